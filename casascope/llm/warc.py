"""Web archives in WARC format, with repeated payloads stored once.

Crawls fetch the same content again and again. Payloads are compared by their digests; of records with
equal payloads the first stays a ``response``, and the others are written as ``revisit`` records that
refer to it and hold no payload. Reading joins them to the original again. Up to ``SMALL_TABLE`` payloads that
occur repeatedly are made known to every task, and pages stay where they are; more of them make pages move once.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casascope.session import bounded_broadcast, materialize

#: As many digests with an id, of some 100 bytes each, are sent to every task.
SMALL_TABLE = 200_000

END = "\r\n"
HTTP_HEAD = f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}"
#: The profile that the WARC standard defines for revisits with an equal payload.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def resolve_revisits(
    pages: DataFrame, id_column: str = "page_id", payload_column: str = "html", min_bytes: int = 100
) -> DataFrame:
    """``pages`` with ``payload_digest``, ``payload_bytes``, ``record_type`` and ``refers_to``.

    Of rows with equal payloads of at least ``min_bytes`` bytes, that with the smallest id is the
    ``response`` and the others ``revisit`` it; ``refers_to`` is its id. Smaller payloads are
    always responses. A null payload counts as empty. Rows that repeat the smallest id are
    all responses; rows with a null id revisit a row that has one, else they are responses.
    Columns of ``pages`` named like one of the four are replaced. An empty table gives an empty result.
    """
    payload = F.coalesce(F.col(payload_column), F.lit("")).cast("binary")
    own = [c for c in pages.columns if c not in ("payload_digest", "payload_bytes", "record_type", "refers_to")]
    hashed = pages.select(F.struct(*own).alias("page"), F.col(id_column).alias("id"), payload.alias("payload")).select(
        "page", "id", F.sha2("payload", 256).alias("payload_digest"), F.octet_length("payload").cast("long").alias("payload_bytes"))
    # Beyond that size the join shuffles both sides by itself and can split a payload that very many rows share.
    originals, _ = bounded_broadcast(
        hashed.where(F.col("payload_bytes") >= min_bytes)
        .groupBy("payload_digest").agg(F.min("id").alias("original"), F.count("*").alias("times"))
        .where("times > 1").select("payload_digest", "original"), SMALL_TABLE)
    again = F.col("original").isNotNull() & ~F.col("id").eqNullSafe(F.col("original"))
    return hashed.join(originals, "payload_digest", "left").select(
        *(F.col("page").getField(c).alias(c) for c in own), "payload_digest", "payload_bytes",
        F.when(again, "revisit").otherwise("response").alias("record_type"),
        F.when(again, F.col("original")).alias("refers_to"),
    )


def _record_id(key: Column) -> Column:
    """A UUID that depends on the page's id only, so a repeated write gives the same archive."""
    digest = F.md5(F.concat(F.lit("page "), F.coalesce(key.cast("string"), F.lit("unknown"))))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))


def _line(name: str, value: Column) -> Column:
    """A header line, left out if the value is null; line breaks in it are percent-encoded."""
    safe = F.replace(F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), safe, F.lit(END)), F.lit(""))


def write_archives(
    resolved: DataFrame,
    path: str,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
    date: Column | None = None,
    records_per_file: int = 1_000,
) -> None:
    """Write one record per row of ``resolved`` as compressed WARC files into the new folder ``path``.

    Each record gets fresh headers: type, id, ``date`` (default: now), URL, payload digest and
    lengths. The page's id is kept in a header of its own, ``Page-ID``. A file is read whole, so
    ``records_per_file`` should keep it well below 1 GB.
    """
    moment = F.to_utc_timestamp(date if date is not None else F.current_timestamp(), F.current_timezone())
    revisit = F.col("record_type") == "revisit"
    payload = F.when(revisit, "").otherwise(F.coalesce(F.col(payload_column), F.lit("")))
    head = F.concat(F.lit(HTTP_HEAD), _line("Content-Length", F.col("payload_bytes")), F.lit(END))
    record = F.concat(
        F.lit(f"WARC/1.1{END}"),
        _line("WARC-Type", F.col("record_type")),
        _line("WARC-Record-ID", _record_id(F.col(id_column))),
        _line("WARC-Date", F.date_format(moment, "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _line("WARC-Target-URI", F.col(url_column)),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "payload_digest")),
        _line("WARC-Refers-To", F.when(revisit, _record_id(F.col("refers_to")))),
        _line("WARC-Profile", F.when(revisit, SAME_PAYLOAD)),
        _line("Page-ID", F.col(id_column)),
        _line("Content-Type", F.lit("application/http;msgtype=response")),
        _line("Content-Length", F.octet_length(head) + F.octet_length(payload)),
        F.lit(END), head, payload, F.lit(f"{END}\r"),
    )
    # The writer ends each row with a line feed, the last byte of a record.
    (resolved.select(record.alias("value")).write
        .option("lineSep", "\n").option("compression", "gzip").option("maxRecordsPerFile", records_per_file)
        .text(path))


def parse_archive(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and payload of every record of a compressed archive.

    Records are cut by their stated length, so a payload may hold anything, even other records.
    """
    with gzip.open(io.BytesIO(content)) as archive:
        while version := archive.readline():
            if not version.strip():
                continue
            headers = {}
            while (line := archive.readline().rstrip(b"\r\n")):
                name, _, value = line.partition(b":")
                headers[name.decode().lower()] = value.strip().decode("utf-8", "replace")
            block = archive.read(int(headers["content-length"]))
            yield headers, block.partition(b"\r\n\r\n")[2]


def read_archives(spark: SparkSession, path: str, with_payload: bool = False) -> DataFrame:
    """One row per record below ``path``, with revisits joined to the response they refer to.

    ``payload_bytes`` and ``payload_digest`` are measured on the stored payload, for revisits on
    that of their original. ``refers_to`` is the original's page id. ``payload`` is added on
    request, and is null for revisits.
    """
    schema = (
        "record_id string, refers_to_id string, record_type string, page_id long, url string, "
        "payload_bytes long, payload_digest string, payload binary"
    )
    types = {"payload": pa.binary(), "payload_bytes": pa.int64(), "page_id": pa.int64()}
    names = [field.split()[0] for field in schema.split(", ")]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch(rows: list[tuple]) -> pa.RecordBatch:
            return pa.record_batch(
                [pa.array(c, types.get(n, pa.string())) for n, c in zip(names, zip(*rows))], names=names
            )

        for files in batches:
            for content in files["content"]:
                rows, held = [], 0
                for h, payload in parse_archive(content.as_py()):
                    revisit = h["warc-type"] == "revisit"
                    page = h.get("page-id")
                    rows.append((
                        h["warc-record-id"], h.get("warc-refers-to"), h["warc-type"], int(page) if page else None,
                        h.get("warc-target-uri"), None if revisit else len(payload),
                        None if revisit else hashlib.sha256(payload).hexdigest(),
                        payload if with_payload and not revisit else None,
                    ))
                    held += len(payload)
                    if held > 1 << 24 or len(rows) >= 10_000:
                        yield batch(rows)
                        rows, held = [], 0
                if rows:
                    yield batch(rows)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    records = files.mapInArrow(parse, schema)
    if not with_payload:
        records = materialize(records)
    revisits = records.where(F.col("refers_to_id").isNotNull())
    referred = revisits.select(F.col("refers_to_id").alias("record_id")).distinct()
    originals = materialize(
        records.where("record_type = 'response'").join(referred, "record_id", "left_semi")
        .groupBy(F.col("record_id").alias("refers_to_id"))
        .agg(F.min("page_id").alias("refers_to"), F.first("payload_bytes").alias("payload_bytes"),
             F.first("payload_digest").alias("payload_digest"))
    )
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"]
    columns += ["payload"] if with_payload else []
    responses = records.where(F.col("refers_to_id").isNull()).withColumn("refers_to", F.lit(None).cast("long"))
    resolved = revisits.drop("payload_bytes", "payload_digest").join(originals, "refers_to_id", "left")
    return responses.select(columns).union(resolved.select(columns))
