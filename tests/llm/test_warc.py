import hashlib
import os

from pyspark.sql import functions as F

from casascope.llm import jobs
from casascope.llm.warc import parse_archive, read_archives, resolve_revisits, write_archives

LONG = "x" * 120
# Made-up payloads: repeats, one that holds a record of its own, odd line ends and characters.
PAGES = [
    (5, "http://a/", LONG), (2, "http://b/\r\nWARC-Type: forged", LONG), (9, None, LONG), (1, "http://c/", "short"), (3, "http://d/", "short"),
    (4, "http://e/", None), (6, "http://f/", ""), (7, "http://g/", "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" * 9),
    (8, "http://h/é", "è\x00\u2028\n\r\n" * 50), (None, "http://i/", LONG), (10, "http://j/", "y" * 3_000_000),
]


def test_round_trip_is_exact(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    write_archives(resolve_revisits(pages), str(tmp_path / "warc"), records_per_file=3)
    found = {r.page_id: r for r in read_archives(spark, str(tmp_path / "warc"), with_payload=True).collect()}
    assert len(found) == len(PAGES)
    for page_id, _, html in PAGES:
        payload, row = (html or "").encode(), found[page_id]
        again = html == LONG and page_id != 2
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", 2) if again else ("response", None))
        assert row.payload == (None if again else payload)
    assert found[2].url == "http://b/%0D%0AWARC-Type: forged" and found[9].url is None


def test_every_page_is_archived(spark, sf0001):
    pages = spark.read.parquet(os.path.join(sf0001, "pages.parquet")).collect()
    first = {}
    for p in sorted(pages, key=lambda p: p.page_id):
        first.setdefault(p.html or "", p.page_id)
    want = set()
    for p in pages:
        raw = (p.html or "").encode()
        again = len(raw) >= 100 and first[p.html] != p.page_id
        want.add((p.page_id, len(raw), hashlib.sha256(raw).hexdigest(), "revisit" if again else "response", first[p.html] if again else None))
    assert {tuple(r) for r in jobs.archive_pages(spark, sf0001).collect()} == want


def test_dates_are_utc_and_extra_columns_stay(spark, tmp_path):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        pages = spark.createDataFrame([(1, "u", LONG, "a", 5), (2, "u", LONG, "b", 6)],
                                      "page_id long, url string, html string, original string, id int")
        resolved = resolve_revisits(pages)
        assert [(r.original, r.id, r.refers_to) for r in resolved.orderBy("page_id").collect()] == [("a", 5, None), ("b", 6, 1)]
        write_archives(resolved, str(tmp_path / "warc"), date=F.lit("2024-05-01 08:00:00").cast("timestamp"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    heads = [h for f in (tmp_path / "warc").glob("*.gz") for h, _ in parse_archive(f.read_bytes())]
    assert [h["warc-date"] for h in heads] == ["2024-04-30T23:00:00Z"] * 2


def test_no_pages(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    write_archives(resolve_revisits(pages), str(tmp_path / "warc"))
    assert read_archives(spark, str(tmp_path / "warc")).count() == 0
