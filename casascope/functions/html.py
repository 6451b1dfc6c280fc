"""Column expressions that read the portal's HTML markup.

Pages are matched with regular expressions over the raw text: the markup of
interest (a result list, a hydration script, a feature list) is simple, so
built-in ``regexp_extract`` / ``regexp_extract_all`` and higher-order array
functions read it inside the JVM, page by page, in the scan stage.
"""

from __future__ import annotations

import json
from html import unescape
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

from casascope.functions.documents import id_text, strip


def _class_block(tag: str, css_class: str) -> str:
    """Regex capturing the inner text of the first ``<tag class="… css_class …">``."""
    return (
        rf"(?is)<{tag}\b[^>]*\bclass\s*=\s*[\"'][^\"']*(?<![\w-]){css_class}(?![\w-])[^\"']*[\"'][^>]*>"
        rf"(.*?)</{tag}\s*>"
    )


def class_block(html: Column, tag: str, css_class: str) -> Column:
    """Inner text of the first element ``tag`` carrying ``css_class``, or null."""
    pattern = _class_block(tag, css_class)
    return F.when(html.rlike(pattern), F.regexp_extract(html, pattern, 1))


def list_items(html: Column, css_class: str) -> Column:
    """The ``li`` elements of the first ``ul`` carrying ``css_class``, with all
    they hold; null without such a list.

    The page is cut at every list and item tag. Only items one level deep are
    items of this list; a list nested in one is part of it.
    """
    opening = _class_block("ul", css_class).removesuffix(r"(.*?)</ul\s*>")
    parts = F.split(F.regexp_extract(html, opening + ".*", 0), r"(?i)(?=</?(?:ul|li)\b)")

    def add(state: Column, part: Column) -> Column:
        depth, items = state["depth"], state["items"]
        starts_item = (depth == 1) & part.rlike(r"(?i)^</?li\b")
        longer = F.concat(F.slice(items, 1, F.size(items) - 1), F.array(F.concat(F.element_at(items, -1), part)))
        return F.struct(
            # After its end the list stays closed, whatever follows on the page.
            F.when(depth == -1, -1)
            .when(part.rlike(r"(?i)^<ul\b"), depth + 1)
            .when(part.rlike(r"(?i)^</ul\b"), F.when(depth == 1, -1).otherwise(depth - 1))
            .otherwise(depth).alias("depth"),
            F.when(starts_item, F.concat(items, F.array(part)))
            .when((depth >= 1) & (F.size(items) > 0), longer)
            .otherwise(items).alias("items"),
        )

    empty = F.struct(F.lit(0).alias("depth"), F.array().cast("array<string>").alias("items"))
    items = F.aggregate(parts, empty, add, lambda state: state["items"])
    return F.when(html.rlike(opening), F.filter(items, lambda item: item.rlike(r"(?i)^<li\b")))


def item_hrefs(items: Column) -> Column:
    """The ``href`` of each item's first anchor; items with no anchor, or whose
    first anchor has no ``href``, are skipped."""
    anchor_attrs = F.transform(
        items, lambda li: F.when(li.rlike(r"(?is)<a\b"), F.regexp_extract(li, r"(?is)<a\b([^>]*)>", 1))
    )
    hrefs = F.transform(
        anchor_attrs,
        lambda a: F.when(
            a.rlike(r"(?is)(^|\s)href\s*="),
            F.regexp_extract(a, r"""(?is)(?:^|\s)href\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", 0),
        ),
    )
    values = F.transform(
        hrefs,
        lambda h: F.regexp_replace(
            F.regexp_replace(h, r"""(?is)^\s*href\s*=\s*""", ""), r"""^["']|["']$""", ""
        ),
    )
    return F.filter(values, lambda h: h.isNotNull())


#: Character references by name, some of them valid without a semicolon, and numbers that pages use as in Windows-1252.
REFERENCES = dict(html5) | {f"#{n};": unescape(f"&#{n};") for n in [0, *range(0x80, 0xA0)]}

_BARE = "|".join(sorted((name for name in html5 if not name.endswith(";")), key=len, reverse=True))
REFERENCE = rf"&(?:#[0-9]{{1,7}};?|#[xX][0-9a-fA-F]{{1,6}};?|[A-Za-z][A-Za-z0-9]*;|{_BARE})"


def _decode_reference(reference: Column) -> Column:
    """The text that one match of ``REFERENCE`` stands for; itself if the name is unknown."""
    digits = F.regexp_extract(reference, "^&#[xX]?([0-9a-fA-F]+)", 1)
    code = F.when(reference.rlike("^&#[xX]"), F.conv(digits, 16, 10)).otherwise(digits).try_cast("bigint")
    valid = ~code.between(0xD800, 0xDFFF) & (code <= 0x10FFFF)
    character = F.decode(F.unhex(F.lpad(F.hex(F.when(valid, code).otherwise(0xFFFD)), 8, "0")), "UTF-32")
    known = F.from_json(F.lit(json.dumps(REFERENCES)), "map<string,string>")
    name = F.when(digits != "", F.concat(F.lit("#"), code, F.lit(";"))).otherwise(F.substring(reference, 2, 40))
    return F.coalesce(F.try_element_at(known, name), F.when(digits != "", character), reference)


def decode_references(text: Column) -> Column:
    """``text`` with its character references decoded once, from left to right."""
    between = F.split(text, REFERENCE)
    found = F.transform(F.regexp_extract_all(text, F.lit(REFERENCE), F.lit(0)), _decode_reference)
    pieces = F.zip_with(between, found, lambda before, character: F.concat(before, F.coalesce(character, F.lit(""))))
    return F.when(text.contains("&"), F.array_join(pieces, "")).otherwise(text)


def element_text(inner: Column) -> Column:
    """Text of an element: its tags removed, character references decoded, stripped."""
    return strip(decode_references(F.regexp_replace(inner, r"(?s)<!--.*?-->|<[^>]*>", "")))


def script_by_id(html: Column, element_id: str) -> Column:
    """Text inside the first ``<script>`` whose id is ``element_id``, or null."""
    pattern = rf"(?is)<script\b[^>]*\bid\s*=\s*[\"']{element_id}[\"'][^>]*>(.*?)</script\s*>"
    return F.when(html.rlike(pattern), F.regexp_extract(html, pattern, 1))


def json_object_or_null(text: Column) -> Column:
    """``text`` when it parses as a JSON object, else null."""
    is_object = strip(text).startswith("{") & F.get_json_object(text, "$").isNotNull()
    return F.when(is_object, text)


def payload_listing_id(payload: Column) -> Column:
    return id_text(F.get_json_object(payload, "$.listing.id"))


def feature_lists(html: Column) -> Column:
    """Struct ``(k, v)`` of the stripped ``dt`` and ``dd`` texts of the first
    ``dl.im-features__list``, in page order; null when the list is missing."""
    block = class_block(html, "dl", "im-features__list")
    return F.when(
        block.isNotNull(),
        F.struct(
            F.transform(F.regexp_extract_all(block, F.lit(r"(?is)<dt\b[^>]*>(.*?)</dt\s*>"), 1), element_text).alias("k"),
            F.transform(F.regexp_extract_all(block, F.lit(r"(?is)<dd\b[^>]*>(.*?)</dd\s*>"), 1), element_text).alias("v"),
        ),
    )


def features_from_lists(lists: Column) -> Column:
    """Map of a ``feature_lists`` struct: each label to its value, the last
    value winning for a repeated label. Null when the list is missing or the
    counts differ.

    ``lists`` should be a column reference: the label array is read once per
    element inside the lambda, so passing the parsing expression itself would
    re-run it for every element.
    """
    labels, values = lists["k"], lists["v"]
    pairs = F.arrays_zip(labels.alias("k"), values.alias("v"))
    last_of_each = F.filter(
        pairs,
        lambda e, i: ~F.array_contains(F.slice(labels, i + 2, F.greatest(F.size(labels), F.lit(1))), e["k"]),
    )
    entries = F.transform(last_of_each, lambda e: F.struct(e["k"].alias("key"), e["v"].alias("value")))
    return F.when(
        lists.isNotNull() & (F.size(labels) == F.size(values)), F.map_from_entries(entries)
    )


def with_feature_map(df, html: str = "html", name: str = "features"):
    """``df`` with column ``name``: the feature map of each page.

    Two projections: the page is scanned once into label and value arrays,
    then the map is built from those arrays.
    """
    return (
        df.withColumn("_feature_lists", feature_lists(F.col(html)))
        .withColumn(name, features_from_lists(F.col("_feature_lists")))
        .drop("_feature_lists")
    )
