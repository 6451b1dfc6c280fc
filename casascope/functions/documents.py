"""Schema and column expressions for raw advert documents.

Every JSON leaf is declared as text: the portal writes the same field as a
string in one advert and a number in the next, and a text field accepts both
(an integer field would turn ``"2"`` into null). Parsing to numbers happens
once, here, with ``try_cast`` so a bad value becomes null instead of failing
the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casascope.rules import DEFAULT_RULES, Rules

S = T.StringType()


def _struct(**fields) -> T.StructType:
    return T.StructType([T.StructField(k, v) for k, v in fields.items()])


NAME = _struct(name=S)
LOCATION = _struct(nation=NAME, region=NAME, province=NAME, city=NAME, address=S, streetNumber=S)
PROPERTY = _struct(
    location=LOCATION,
    surfaceConstitution=_struct(
        totalMainSurface=S,
        surfaceConstitutionElements=T.ArrayType(_struct(floor=S)),
    ),
    surfaceValue=S,
    price=_struct(price=S),
    condition=_struct(id=S),
    description=S,
)

# The raw advert document: listing, the portal's flags, the feature list, and
# the provenance fields added by the crawler.
RAW_DOCUMENT = _struct(
    listing=_struct(
        id=S,
        advertiser=_struct(agency=_struct(displayName=S)),
        properties=T.ArrayType(PROPERTY),
    ),
    trovakasa=_struct(inAsta=S, bagni=S),
    details=_struct(value=T.MapType(S, S)),
    microzone=S,
    url=S,
)


def parse_document(body: Column) -> Column:
    """Parse JSON text into ``RAW_DOCUMENT``; null when it is not a JSON object.

    Validity is a question of its own: in an object with a field of an
    unexpected type only that field is null, and the rest is loaded.
    """
    return F.when(F.json_object_keys(body).isNotNull(), F.from_json(body, RAW_DOCUMENT))


def is_invalid(doc: Column) -> Column:
    return doc.isNull()


def first_property(doc: Column) -> Column:
    return F.get(doc["listing"]["properties"], 0)


def strip(c: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, newlines)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def id_text(raw: Column) -> Column:
    """An id as text; a numeric id with a fraction or exponent (JSON floats
    arrive as ``1.006E9``) becomes its integer decimal text."""
    numeric = raw.rlike(r"^-?[0-9]+(\.[0-9]*)?([eE][-+]?[0-9]+)?$") & raw.rlike("[.eE]")
    as_integer = ((raw).try_cast("decimal(38,10)")).try_cast("bigint").cast("string")
    return F.when(numeric, as_integer).otherwise(raw)


def id_from_url(url: Column) -> Column:
    """Digits of an ``/annunci/<digits>/`` segment, or null."""
    return F.nullif(F.regexp_extract(url, r"/annunci/([0-9]+)/", 1), F.lit(""))


def listing_id(doc: Column, row_url: Column | None = None) -> Column:
    """``listing.id`` as text, else the id in the body's url, else in the row's url."""
    parts = [id_text(doc["listing"]["id"]), id_from_url(doc["url"])]
    if row_url is not None:
        parts.append(id_from_url(row_url))
    return F.coalesce(*parts)


def reject_reason(doc: Column, lid: Column) -> Column:
    """Why a document cannot be loaded, or null when it can."""
    n_props = F.coalesce(F.size(doc["listing"]["properties"]), F.lit(0))
    return (
        F.when(is_invalid(doc), F.lit("invalid_json"))
        .when(doc["listing"].isNull(), F.lit("no_listing"))
        .when(n_props <= 0, F.lit("no_properties"))
        .when(lid.isNull(), F.lit("no_id"))
    )


def agency(doc: Column, rules: Rules = DEFAULT_RULES) -> Column:
    return F.coalesce(doc["listing"]["advertiser"]["agency"]["displayName"], F.lit(rules.private_agency))


def place(p: Column, level: str, default: str) -> Column:
    return F.coalesce(p["location"][level]["name"], F.lit(default))


def address(p: Column) -> Column:
    """Street plus the trimmed number when there is one; empty without a street."""
    street = p["location"]["address"]
    number = strip(p["location"]["streetNumber"])
    with_number = F.when(number.isNotNull() & (number != ""), F.concat(street, F.lit(" "), number))
    return F.when(street.isNull(), F.lit("")).otherwise(F.coalesce(with_number, street))


def surface_number(text: Column) -> Column:
    """``1.250,5 m²`` -> 1250: cut at m², trim, cut at the first comma, drop
    thousands dots, then all digits or unusable (null)."""
    t = F.substring_index(text, "m²", 1)
    t = strip(t)
    t = F.substring_index(t, ",", 1)
    t = F.replace(t, F.lit("."), F.lit(""))
    return F.when(t.rlike(r"^[0-9]+$"), (t).try_cast("int"))


def surface(p: Column) -> Column:
    return F.coalesce(
        surface_number(p["surfaceConstitution"]["totalMainSurface"]),
        surface_number(p["surfaceValue"]),
    )


def price(p: Column) -> Column:
    """Price truncated to an integer; 0 when missing or not a number."""
    return F.coalesce(((p["price"]["price"]).try_cast("decimal(38,6)")).try_cast("bigint"), F.lit(0).cast("bigint"))


def bathrooms(doc: Column) -> Column:
    return F.coalesce((doc["trovakasa"]["bagni"]).try_cast("int"), F.lit(0))


def excluded(doc: Column, p: Column, agency_name: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Auction or new build; case-sensitive exact substrings; never null."""
    desc = p["description"]
    tests = [
        (doc["trovakasa"]["inAsta"]).try_cast("double") > 0,
        p["condition"]["id"] == F.lit(rules.new_build_condition),
        *[desc.contains(phrase) for phrase in rules.auction_phrases],
        agency_name.contains(rules.court_agency_word),
    ]
    out = F.lit(False)
    for t in tests:
        out = out | F.coalesce(t, F.lit(False))
    return out


def _word(token: str) -> str:
    """Regex for ``token`` not glued to a preceding letter or digit, and, when
    it ends in a letter or digit, not followed by one."""
    import re as _re

    tail = r"(?![\p{L}\p{N}])" if token[-1].isalnum() else ""
    return r"(?<![\p{L}\p{N}])" + _re.escape(token) + tail


def floor_from_description(desc: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Floor read from the description, or null.

    Only a description mentioning ``piano`` is read. In the text before the
    first ``piano`` the first floor rule whose word or ``N°`` form appears as a
    whole word wins (so ``11°`` is not floor 1), then ``attico``; then, on the
    whole text, ``piano rialzato`` and ``piano terra``.
    """
    before = F.substring_index(desc, "piano", 1)
    expr = None
    for value, word, ordinal in rules.floor_words:
        cond = before.rlike(f"{_word(word)}|{_word(ordinal)}")
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    expr = (
        expr.when(before.contains("attico"), F.lit("Attico"))
        .when(desc.contains("piano rialzato"), F.lit("Piano Rialzato"))
        .when(desc.contains("piano terra"), F.lit("Piano Terra"))
    )
    return F.when(desc.contains("piano"), expr)


def floor(doc: Column, p: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Structured floor, else the ``piano`` feature, else the description,
    else unknown; then the ``° piano`` suffixes are removed."""
    structured = F.get(p["surfaceConstitution"]["surfaceConstitutionElements"], 0)["floor"]
    structured = F.when(structured.rlike(r"^[0-9]+$") | structured.isin(*rules.floor_named), structured)
    feature = F.try_element_at(doc["details"]["value"], F.lit("piano"))
    out = F.coalesce(
        structured, feature, floor_from_description(p["description"], rules), F.lit(rules.floor_unknown)
    )
    for suffix in rules.floor_suffixes:
        out = F.replace(out, F.lit(suffix), F.lit(""))
    return out
