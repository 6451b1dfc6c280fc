"""Crawls that start from files: the seed file and folders of staged adverts."""

import datetime as dt
import json

import pytest

from casascope.operators.extract import SEED_FIELDS
from casascope.plans import crawl_jobs
from casascope.sources import seed_files, sinks

# Made-up seeds with commas, quotes, a line break, empty fields and white space inside.
SEEDS = [
    ["p", "IT", "PIE", "TO", "TO", "Z1", 'Borgo "Alto", nord', "01", "https://x/?a=1,2", "k"],
    ["", "IT", "", "TO", "TO", "Z2", "two\nlines", "0", "u|v", '"quoted"'],
    ["p", "IT", "PIE", "TO", "TO", "Z3", '5" wide', " 7", "u", ""],
]


def written(rows, separator):
    def field(text):
        return '"' + text.replace('"', '""') + '"' if set(text) & {separator, '"', "\n"} else text
    return [separator.join(map(field, row)) for row in rows]


@pytest.mark.parametrize("separator", [",", "|", "\t", ";"])
@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_seed_file_gives_the_same_rows_with_any_separator(spark, tmp_path, separator, end):
    first, second, third = written(SEEDS, separator)
    lines = [first, "", second, f"only{separator}two", third + ("" if separator == "\t" else "  "), first]
    path = tmp_path / "seeds.txt"
    path.write_bytes(("\ufeff" + end.join(lines) + end).encode())
    out = str(tmp_path / "quarantine")
    rows = crawl_jobs.read_seed_file(spark, str(path), separator, output_dir=out).orderBy("record_no").collect()
    assert [r.record_no for r in rows] == [1, 3, 5, 6]
    assert [[r[c] for c in SEED_FIELDS] for r in rows] == SEEDS + SEEDS[:1]
    assert [r.microzone for r in rows] == ["Z101", "Z20", "Z3 7", "Z101"]
    assert sorted((r.record_no, r.reason) for r in sinks.read_replaced(spark, out).collect()) == [(2, "empty"), (4, "field_count")]


def test_stray_quotes_and_a_missing_last_line_break(spark, tmp_path):
    path = tmp_path / "seeds.txt"
    path.write_text('a"b"|"c"d|"open\nlast|', encoding="utf-8")
    records = seed_files.read_seed_records(spark, str(path)).collect()
    assert [(r.record_no, r.fields) for r in records] == [(1, ['a"b"', '"c"d', '"open']), (2, ["last", ""])]
    with pytest.raises(ValueError):
        seed_files.read_seed_records(spark, str(path), '"')


def advert(number, price, sqm=60):
    home = {"price": {"price": str(price)}, "surfaceConstitution": {"totalMainSurface": str(sqm)},
            "location": {"address": f"Via {number}"}}
    return json.dumps({"listing": {"id": number, "properties": [home]}, "url": f"u{number}"}, indent=number % 2 or None)


@pytest.fixture
def tree(tmp_path):
    """Made-up crawls: prices change, an advert goes, and the last crawl found only a broken file."""
    files = {
        "2024-01-08/Z 1+à/a.json": advert(1, 60000), "2024-01-08/Z 1+à/b.json": advert(2, 90000),
        "2024-01-08/Z 1+à/c.json": advert(3, 95000), "2024-01-08/Z2/x.json": "[1]", "2024-01-08/Z2/notes.txt": "no",
        "2024-01-15/Z 1+à/a.json": advert(1, 50000), "2024-01-15/Z 1+à/b.json": advert(2, 90000),
        "2024-01-15/Z 1+à/d.json": advert(4, 40000), "2024-01-22/Z2/y.json": '{"url": "u"}',
    }
    for name, body in files.items():
        path = tmp_path / "tree" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(body, encoding="utf-8")
    return str(tmp_path / "tree")
