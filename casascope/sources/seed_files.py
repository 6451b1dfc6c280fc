"""Zone seeds from a delimited text file.

A seed file steers a crawl: one record per micro-zone, so it stays small however many adverts the
crawl finds. It is read whole, because a quoted field may span lines and a record's number counts
every record before it.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casascope.operators.extract import SEED_FIELDS
from casascope.rules import DEFAULT_RULES, Rules


def read_seed_records(spark: SparkSession, path: str, separator: str = "|") -> DataFrame:
    """Every record of the UTF-8 file at ``path``: ``record_no`` (from 1), ``record`` as written,
    and its ``fields`` without quoting.

    A field that starts with a double quote ends at the next single one, if a separator or the
    record's end follows; inner quotes are doubled. Any other double quote is ordinary text. White
    space after the last field is dropped. A blank line is a record with one empty field.
    """
    if len(separator) != 1 or separator in '"\r\n':
        raise ValueError("the separator must be one character, and no quote or line break")
    sep = re.escape(separator)
    blank = rf"[\s&&[^{sep}\n]]"
    quoted = rf'"(?:[^"]++|"")*+"(?={sep}|{blank}*+(?:\n|\z))'
    field = rf"(?:{quoted}|[^{sep}\n]*+)"
    record = rf"(?!\z)({field}(?:{sep}{field})*+){blank}*?(?:\n|\z)"
    text = F.regexp_replace("value", r"^\uFEFF", "")
    records = spark.read.text(path, wholetext=True).select(
        F.posexplode(F.regexp_extract_all(text, F.lit(record), F.lit(1))).alias("pos", "record")
    ).withColumn("record", F.regexp_replace("record", rf"{blank}+\z", ""))
    # With a separator in front, every field is a match of at least one character.
    fields = F.regexp_extract_all(F.concat(F.lit(separator), "record"), F.lit(f"{sep}({field})"), F.lit(1))
    return records.select(
        (F.col("pos") + 1).cast("long").alias("record_no"), "record",
        F.transform(fields, lambda f: F.when(
            f.rlike(r'\A"(?:[^"]++|"")*+"\z'), F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
        ).otherwise(f)).alias("fields"),
    )


def seeds_of_records(records: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Seed rows of the records with exactly one value for each seed field."""
    return records.where(F.size("fields") == len(SEED_FIELDS)).select(
        "record_no", *[F.col("fields")[i].alias(name) for i, name in enumerate(SEED_FIELDS)]
    ).withColumn("microzone", F.concat_ws(rules.microzone_separator, "zone_code", "microzone_code"))


def malformed_records(records: DataFrame) -> DataFrame:
    """The other records, blank ones included, with their number and the reason."""
    return records.where(F.size("fields") != len(SEED_FIELDS)).select(
        "record_no", "record", F.when(F.col("record") == "", "empty").otherwise("field_count").alias("reason")
    )
