"""Small made-up inputs with the results worked out by hand."""

import json

from pyspark.sql import functions as F

from casascope.operators import extract
from casascope.sources import sinks

ADVERT = {"listing": {"id": 7, "properties": [{"price": {"price": "90000"}}]}, "url": "https://x/annunci/7/"}


def _docs(spark, bodies):
    rows = [(i, "Z1", body) for i, body in enumerate(bodies)]
    return spark.createDataFrame(rows, "doc_id long, microzone string, body string").withColumn(
        "snapshot_date", F.lit("2024-03-25").cast("date"))


def test_staged_documents_hold_every_field_of_the_payload(spark):
    payload = {"listing": {"id": 7, "title": "Casa \"blu\" {1}", "tags": [1, None, "}"]}, "unknown": {"deep": [{"x": 1.5}]}, "url": "old"}
    rows = [("s", "Z1", "https://x/annunci/7/", json.dumps(payload), {"piano": "2"}), ("s", "Z1", "u", None, None), ("s", "Z1", "u", "{}", None)]
    adverts = spark.createDataFrame(rows, "seed_url string, microzone string, url string, payload string, features map<string,string>")
    bodies = [json.loads(r.body) for r in extract.render_documents(adverts).collect()]
    assert bodies[0] == payload | {"details": {"value": {"piano": "2"}}, "microzone": "Z1", "url": "https://x/annunci/7/"}
    assert bodies[1] == bodies[2] == {"details": {}, "microzone": "Z1", "url": "u"}


def _pages(spark, *pages):
    rows = [(i, url, 200, html) for i, (url, html) in enumerate(pages)]
    return spark.createDataFrame(rows, "page_id long, url string, http_status int, html string").withColumn(
        "fetched_at", F.lit("2024-01-01").cast("timestamp"))


NESTED = """<ul><li><a href="/menu">m</a></li></ul>
<ul class="annunci-list x"><li><a href="/1">one</a><ul><li><a href="/tag">t</a></li></ul></li>
<li>banner</li><li><ul><li><a href='/2'>two</a></li></ul></li> <LI><a name="n">no href</a></LI><li><a href="/3">three</a></li></ul>
<ul class="annunci-list"><li><a href="/other">o</a></li></ul>"""


def test_links_after_a_nested_list_are_kept(spark):
    found = extract.extract_links(_pages(spark, ("s", NESTED), ("p", "<ul><li><a href='/x'>x</a></li></ul>"))).collect()
    assert [tuple(r) for r in found] == [(0, "s", 1, "/1"), (0, "s", 2, "/2"), (0, "s", 3, "/3")]


def _result_page(start, count):
    items = "".join(f'<li><a href="/{i}">x</a></li>' for i in range(start, start + count))
    return f'<ul class="annunci-list">{items}</ul>'


def test_pagination_stops_after_a_short_page_and_at_a_gap(spark):
    pages = _pages(
        spark, ("a", _result_page(0, 25)), ("a&pag=2", _result_page(25, 3)), ("a&pag=3", _result_page(50, 25)),
        ("b", _result_page(100, 25)), ("b&pag=3", _result_page(150, 25)), ("c&pag=2", _result_page(200, 25)), ("d", None),
    )
    seeds = spark.createDataFrame([(u,) for u in "abcd"], "url string")
    result = extract.result_pages(seeds, pages)
    links = extract.follow_pagination(result).collect()
    assert {r.href for r in links} == {f"/{i}" for i in [*range(28), *range(100, 125)]}
    missing = {(r.url, r.kind, r.last_status) for r in extract.missing_pages(seeds, pages, result).filter("kind <> 'advert'").collect()}
    assert missing == {("b&pag=2", "result_page", None), ("c", "seed", None), ("d", "seed", 200)}


def test_features_are_text_not_markup(spark):
    html = """<dl class="im-features__list"><dt> <b>Piano</b> </dt><dd><span>A &amp; B</span>&#8364; &#x41;&agrave;</dd>
    <dt>tipo</dt><dd>&amp;lt;<!-- no --></dd></dl>"""
    assert extract.extract_features(_pages(spark, ("s", html))).first().features == {"Piano": "A & B€ Aà", "tipo": "&lt;"}


def test_csv_sheets_read_back_exactly(spark, tmp_path):
    rows = [("", None), (None, ""), (" a, b ", 'say "hi"'), ("line\nbreak\r\nhere", "back\\slash\\"), ("\\\"", "è²"), ('"', ",")]
    frame = spark.createDataFrame(rows, "a string, b string")
    sinks.write_csv_sheet(frame, str(tmp_path / "sheet"))
    back = sinks.read_csv_sheet(spark, str(tmp_path / "sheet"), frame.schema).collect()
    assert sorted(map(repr, map(tuple, back))) == sorted(map(repr, rows))
