"""Checks of the jobs that have no DuckDB statement: an independent Python
reading of the same pages and documents, and accounting identities of the
load and cleaning jobs (kept plus removed equals the input)."""

import datetime as dt
import json
from collections import Counter
from html.parser import HTMLParser

import pytest
from pyspark.sql import functions as F

from casascope.operators.audit import cleaning_audit
from casascope.plans import crawl_jobs, listing_jobs
from casascope.sources.tables import read_table


class _PageReader(HTMLParser):
    """Raw text of ``script#js-hydration`` and of the dt/dd items of the first
    ``dl`` whose class list holds ``im-features__list``."""

    def __init__(self):
        super().__init__(convert_charrefs=False)
        self.script = None
        self.labels, self.values = [], []
        self.dl_state = "before"  # before, inside, after
        self._capture = None
        self._buffer = []

    def handle_starttag(self, tag, attrs):
        attrs = dict(attrs)
        if tag == "script" and attrs.get("id") == "js-hydration" and self.script is None:
            self._capture, self._buffer = "script", []
        elif tag == "dl" and self.dl_state == "before" and "im-features__list" in (attrs.get("class") or "").split():
            self.dl_state = "inside"
        elif tag in ("dt", "dd") and self.dl_state == "inside":
            self._capture, self._buffer = tag, []
        elif self._capture:
            self._buffer.append(self.get_starttag_text())

    def handle_endtag(self, tag):
        if tag == self._capture:
            text = "".join(self._buffer)
            if tag == "script":
                self.script = text
            elif tag == "dt":
                self.labels.append(text.strip())
            else:
                self.values.append(text.strip())
            self._capture = None
        elif tag == "dl" and self.dl_state == "inside":
            self.dl_state = "after"
        elif self._capture:
            self._buffer.append(f"</{tag}>")

    def handle_data(self, data):
        if self._capture:
            self._buffer.append(data)

    def handle_entityref(self, name):
        if self._capture:
            self._buffer.append(f"&{name};")

    def handle_charref(self, name):
        if self._capture:
            self._buffer.append(f"&#{name};")


def _read_page(html):
    reader = _PageReader()
    reader.feed(html)
    reader.close()
    features = None
    if reader.dl_state != "before" and len(reader.labels) == len(reader.values):
        features = dict(zip(reader.labels, reader.values))  # a repeated label: the last one wins
    return reader.script, features


def _served_pages(spark, base):
    pages = read_table(spark, base, "page_archive").filter("http_status = 200 AND html IS NOT NULL")
    return {r["page_id"]: r["html"] for r in pages.select("page_id", "html").collect()}


@pytest.mark.parametrize("which", ["sf0001", "odd_dir"])
def test_features_and_payload_against_python_parser(spark, request, which):
    base = request.getfixturevalue(which)
    expected = {pid: _read_page(html) for pid, html in _served_pages(spark, base).items()}
    features = {r["page_id"]: r["features"] for r in crawl_jobs.extract_features(spark, base).collect()}
    assert features == {pid: f for pid, (_, f) in expected.items()}

    def as_object(text):
        try:
            return text if isinstance(json.loads(text), dict) else None
        except (TypeError, ValueError):
            return None

    payloads = {r["page_id"]: r["payload"] for r in crawl_jobs.extract_embedded_json(spark, base).collect()}
    assert set(payloads) == set(expected)
    for pid, (script, _) in expected.items():
        got = payloads[pid]
        want = as_object(script)
        assert (got is None) == (want is None), pid
        if want is not None:
            assert json.loads(got) == json.loads(want), pid


def _text(v):
    """A JSON leaf as the all-text schema reads it (numbers keep their text)."""
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def _dig(obj, *path):
    for key in path:
        if isinstance(key, int):
            if not isinstance(obj, list) or len(obj) <= key:
                return None
            obj = obj[key]
        else:
            if not isinstance(obj, dict):
                return None
            obj = obj.get(key)
    return obj


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_rejects_agree_with_the_audit(spark, request, which):
    base = request.getfixturevalue(which)
    audit = {r["rule"]: r["n_rows"] for r in listing_jobs.cleaning_audit(spark, base).collect()}
    rejects = Counter(r["reason"] for r in listing_jobs.cleaning_rejects(spark, base).collect())
    assert {k: v for k, v in audit.items() if k != "kept" and v} == dict(rejects)
    rows = read_table(spark, base, "listing_rows")
    latest = rows.agg(F.max("snapshot_date")).first()[0]
    last_load = rows.filter(F.col("snapshot_date") == latest).agg(F.max("loaded_at")).first()[0]
    n_load = rows.filter((F.col("snapshot_date") == latest) & (F.col("loaded_at") == last_load)).count()
    assert sum(audit.values()) == n_load
