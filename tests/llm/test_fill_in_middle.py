import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from casascope.llm import fill_in_middle as fim


def brute_force(doc_id, text, percent=100, suffix_first=50):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return doc_id, "plain", text, len(units), None, None
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < suffix_first:
        return doc_id, "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", len(units), len(prefix), len(middle)
    return doc_id, "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", len(units), len(prefix), len(middle)


def made_up():
    """Made-up texts: odd line breaks, markers whole and cut, other scripts, and a very long one."""
    rng = random.Random(2)
    odd = [None, "", "\n", "\n\n", "a", "a\n", "\na", "x\r\ny\u2028z\x0bw\n", "has <P> inside", "<\nP>\n<S\n>", "\\1\n$&\n", "é\n😀\nß"]
    pieces = ["line", "\n", "", " ", "<", "S>", "漢字", "\t", "\r"]
    texts = odd + ["".join(rng.choices(pieces, k=rng.randint(1, 60))) for _ in range(300)]
    return [(i if i % 10 else None, t) for i, t in enumerate([*texts, "long\n" * 400_000 + "end", *texts[-3:]])]


@pytest.mark.parametrize("percent, at_once", [(100, 1 << 24), (60, 100)])
def test_texts_equal_brute_force_and_come_back(spark, monkeypatch, percent, at_once):
    monkeypatch.setattr(fim, "BYTES_AT_ONCE", at_once)
    rows = made_up()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, form int")
    made = fim.fill_in_middle(docs, percent=percent)
    found = made.withColumn("back", fim.restore_text(F.col("output"), F.col("form"))).collect()
    expected = [(*brute_force(*row, percent), row[1] or "") for row in rows]
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert fim.fill_in_middle(docs.limit(0)).count() == 0
