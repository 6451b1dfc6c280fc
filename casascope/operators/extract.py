"""Crawl from the zone seed file and the page archive to staged adverts.

The archive plays the role of the network: a URL is served by its latest
successful fetch (HTTP 200 with a body). Pages are parsed in the scan stage,
and only the extracted fields are shuffled when the latest fetch of each URL
is chosen, so page bodies never travel between tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casascope.functions import html as H
from casascope.operators.cleaning import pick_one
from casascope.rules import DEFAULT_RULES, Rules

SEED_FIELDS = [
    "source", "country_code", "region_code", "province_code", "city_code", "zone_code",
    "zone_desc", "microzone_code", "url", "key",
]


def split_seed_lines(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every seed line split into its fields, with ``valid`` and the cleaned text."""
    text = F.regexp_replace(F.col("line"), r"[\s\r]+$", "")
    parts = F.split(text, r"\|", -1)
    valid = (text != "") & (F.size(parts) == len(SEED_FIELDS))
    return lines.select(
        "line_no", F.col("line"), text.alias("_text"), valid.alias("valid"),
        *[F.when(valid, parts[i]).alias(name) for i, name in enumerate(SEED_FIELDS)],
    ).withColumn(
        "microzone",
        F.concat_ws(rules.microzone_separator, F.col("zone_code"), F.col("microzone_code")),
    )


def read_zone_seeds(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Valid seed rows in file order; repeated lines give repeated rows."""
    return (
        split_seed_lines(lines, rules)
        .filter("valid")
        .select("line_no", *SEED_FIELDS, "microzone")
    )


def malformed_seed_lines(lines: DataFrame) -> DataFrame:
    """Empty lines and lines without exactly ten fields, with their number."""
    return split_seed_lines(lines).filter(~F.col("valid")).select(
        "line_no", "line",
        F.when(F.col("_text") == "", F.lit("empty")).otherwise(F.lit("field_count")).alias("reason"),
    )


def successful(pages: DataFrame) -> Column:
    return (F.col("http_status") == 200) & F.col("html").isNotNull()


def latest_per_url(rows: DataFrame) -> DataFrame:
    """One row per ``url``: greatest ``fetched_at``, ties by greatest ``page_id``."""
    return pick_one(rows, ["url"], ["fetched_at", "page_id"], largest=True)


def resolve_pages(frontier: DataFrame, pages: DataFrame) -> DataFrame:
    """Each frontier URL (repeats kept) with the id and body of its latest
    successful fetch, and ``found``.

    The fetch is chosen on ids and times alone; only the bodies of the chosen pages are read after that.
    """
    wanted = frontier.select("url").distinct()
    served = latest_per_url(
        pages.filter(successful(pages)).join(wanted, "url", "left_semi").select("url", "fetched_at", "page_id")
    ).select("url", "page_id")
    bodies = pages.select("page_id", "url", "html").join(served, ["page_id", "url"])
    return frontier.join(bodies, "url", "left").select(
        "url", "page_id", "html", F.col("page_id").isNotNull().alias("found")
    )


def page_links(pages: DataFrame) -> DataFrame:
    """Result pages with the advert hrefs of their first ``ul.annunci-list``."""
    return (
        pages.filter(successful(pages))
        .select("page_id", "url", H.list_items(F.col("html"), "annunci-list").alias("_items"))
        .filter(F.col("_items").isNotNull())
        .select("page_id", "url", H.item_hrefs(F.col("_items")).alias("hrefs"))
    )


def extract_links(pages: DataFrame) -> DataFrame:
    """One row per link of each result page, with its 1-based position."""
    return page_links(pages).select(
        "page_id", "url", F.posexplode("hrefs").alias("pos", "href")
    ).select("page_id", "url", (F.col("pos") + 1).cast("int").alias("position"), "href")


def result_pages(seeds: DataFrame, pages: DataFrame) -> DataFrame:
    """Latest successful fetch of each seed's numbered result pages:
    ``seed_url``, ``page_no``, ``url``, ``hrefs``, ``n_links``. A served page
    without a result list counts as a page with no links.

    One pass over the archive: a URL can be a seed's first page and, if it ends
    in ``&pag=n``, the n-th page of another. Only pages of known seeds have their
    HTML parsed, and only the links found move on. Jobs store this small table
    and hand it to the steps below.
    """
    seed_urls = seeds.select(F.col("url").alias("seed_url")).distinct()
    numbered = r"^(.*)&pag=([1-9][0-9]*)$"
    later = F.regexp_extract("url", numbered, 2).try_cast("int")
    places = F.array(
        F.struct(F.col("url").alias("seed_url"), F.lit(1).alias("page_no")),
        F.struct(F.regexp_extract("url", numbered, 1).alias("seed_url"), later.alias("page_no")),
    )
    matched = (
        pages.filter(successful(pages))
        .select("url", "fetched_at", "page_id", "html", F.explode(places).alias("_place"))
        .select("url", "fetched_at", "page_id", "html", "_place.*")
        .filter((F.col("page_no") > 1) | (F.col("seed_url") == F.col("url")))
        .join(seed_urls, "seed_url")
    )
    hrefs = F.coalesce(H.item_hrefs(F.col("_items")), F.array().cast("array<string>"))
    parsed = matched.select(
        "seed_url", "page_no", "url", "fetched_at", "page_id", H.list_items(F.col("html"), "annunci-list").alias("_items")
    ).select("seed_url", "page_no", "url", "fetched_at", "page_id", hrefs.alias("hrefs"))
    latest = pick_one(parsed, ["seed_url", "page_no", "url"], ["fetched_at", "page_id"], largest=True)
    return latest.select("seed_url", "page_no", "url", "hrefs", F.size("hrefs").alias("n_links"))


def kept_pages(result: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Result pages kept by pagination: numbering gapless from 1 and every
    earlier page full. The window runs over one small row per page."""
    w = Window.partitionBy("seed_url").orderBy("page_no")
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    summary = result.select("seed_url", "page_no", "n_links").withColumns(
        {
            "_rank": F.row_number().over(w),
            "_all_full": F.coalesce(F.min((F.col("n_links") >= rules.page_size).cast("int")).over(earlier), F.lit(1)),
        }
    )
    return summary.filter((F.col("page_no") == F.col("_rank")) & (F.col("_all_full") == 1)).select(
        "seed_url", "page_no", "n_links"
    )


def follow_pagination(result: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Links of each seed's kept result pages: seed_url, page_no, position, href."""
    kept = kept_pages(result, rules).select("seed_url", "page_no")
    return result.join(kept, ["seed_url", "page_no"], "left_semi").select(
        "seed_url", "page_no", F.posexplode("hrefs").alias("pos", "href")
    ).select("seed_url", "page_no", (F.col("pos") + 1).cast("int").alias("position"), "href")


def next_page_urls(result: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """URL of the page after each kept full page."""
    kept = kept_pages(result, rules)
    return kept.filter(F.col("n_links") >= rules.page_size).select(
        "seed_url",
        F.concat(F.col("seed_url"), F.lit("&pag="), (F.col("page_no") + 1).cast("string")).alias("url"),
    )


def tag_provenance(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """Each link with its seed's URL, micro-zone and zone name, once per seed row."""
    return links.join(
        seeds.select(F.col("url").alias("seed_url"), "microzone", "zone_desc"), "seed_url"
    ).select("href", "seed_url", "microzone", "zone_desc")


def links_per_seed(seeds: DataFrame, result: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Links and kept pages found for each seed row (zero when none)."""
    kept = kept_pages(result, rules)
    per_seed = kept.groupBy("seed_url").agg(
        F.sum("n_links").alias("n_links"), F.count(F.lit(1)).alias("n_pages")
    )
    return seeds.join(per_seed, seeds["url"] == per_seed["seed_url"], "left").select(
        "line_no", "url", "microzone",
        F.coalesce(F.col("n_links"), F.lit(0)).cast("long").alias("n_links"),
        F.coalesce(F.col("n_pages"), F.lit(0)).cast("long").alias("n_pages"),
    )


def missing_pages(seeds: DataFrame, pages: DataFrame, result: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """URLs the crawl needs that the archive cannot serve, with their kind and
    the status of their latest fetch."""
    needed = (
        seeds.select("url", F.lit(1).alias("_kind"))
        .unionByName(next_page_urls(result, rules).select("url", F.lit(2).alias("_kind")))
        .unionByName(follow_pagination(result, rules).select(F.col("href").alias("url"), F.lit(3).alias("_kind")))
        .groupBy("url").agg(F.min("_kind").alias("_kind"))
    )
    # One small row per URL of the archive answers both questions: served at all, and last status.
    fetched = pages.groupBy("url").agg(
        F.max(successful(pages)).alias("_served"),
        F.max_by("http_status", F.struct("fetched_at", "page_id")).alias("last_status"),
    )
    return needed.join(fetched, "url", "left").filter(~F.coalesce("_served", F.lit(False))).select(
        "url",
        F.element_at(F.array(F.lit("seed"), F.lit("result_page"), F.lit("advert")), F.col("_kind")).alias("kind"),
        F.col("last_status").cast("int").alias("last_status"),
    )


def extract_embedded_json(pages: DataFrame) -> DataFrame:
    """The hydration JSON of each successful page, and the advert id in it."""
    payload = H.json_object_or_null(H.script_by_id(F.col("html"), "js-hydration"))
    return pages.filter(successful(pages)).select(
        "page_id", "url", payload.alias("payload")
    ).withColumn("listing_id", H.payload_listing_id(F.col("payload")))


def extract_features(pages: DataFrame) -> DataFrame:
    """The feature map of each successful page."""
    return H.with_feature_map(pages.filter(successful(pages)).select("page_id", "html")).select("page_id", "features")


def advert_pages(pages: DataFrame, urls: DataFrame | None = None) -> DataFrame:
    """Latest successful fetch per URL, parsed: ``url``, ``payload``, ``features``.

    Parsing happens before the shuffle that picks the latest fetch, so only
    the payload and features move between tasks.
    """
    ok = pages.filter(successful(pages))
    if urls is not None:
        ok = ok.join(urls.select("url").distinct(), "url", "left_semi")
    parsed = H.with_feature_map(ok.select(
        "url", "fetched_at", "page_id", "html",
        H.json_object_or_null(H.script_by_id(F.col("html"), "js-hydration")).alias("payload"),
    )).drop("html")
    return latest_per_url(parsed).select("url", "payload", "features")


def link_pages(seeds: DataFrame, pages: DataFrame, result: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Staged adverts: each link occurrence whose URL the archive serves, with
    its provenance and the page's payload and features."""
    links = tag_provenance(seeds, follow_pagination(result, rules))
    served = advert_pages(pages, links.select(F.col("href").alias("url"))).withColumnRenamed("url", "href")
    return links.join(served, "href").select("seed_url", "microzone", F.col("href").alias("url"), "payload", "features")


def render_documents(adverts: DataFrame) -> DataFrame:
    """Adverts as raw documents: every field of the payload, known or not, plus
    the feature map as ``details.value``, the micro-zone and the URL. A missing
    payload yields a document without ``listing``."""
    added = F.to_json(F.struct(
        F.struct(F.col("features").alias("value")).alias("details"), "microzone", "url"
    ))
    own = ("details", "microzone", "url")
    fields = F.map_filter(F.from_json("payload", "map<string,variant>"), lambda name, _: ~name.isin(*own))
    payload = F.to_json(fields)
    # Two JSON objects become one: the payload's text up to its last brace, then the rest.
    body = F.when(F.size(fields) > 0, F.concat(F.regexp_replace(payload, r"\}$", ","), F.substring(added, 2, 1 << 30)))
    return adverts.select("microzone", "url", F.coalesce(body, added).alias("body"))
