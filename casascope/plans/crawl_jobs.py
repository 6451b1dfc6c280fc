"""Crawl jobs over the zone seed file (``seed_lines``) and the page archive
(``page_archive``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casascope.operators import extract as X
from casascope.rules import DEFAULT_RULES, Rules
from casascope.session import materialize, spread, workspace
from casascope.sources import seed_files, sinks, staging
from casascope.sources.tables import read_table


def _seeds(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return X.read_zone_seeds(read_table(spark, base_dir, "seed_lines"), rules)


def _pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return spread(read_table(spark, base_dir, "page_archive"))


def read_zone_seeds(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES,
                    output_dir: str | None = None) -> DataFrame:
    """Valid seed rows; malformed lines go to a quarantine table with their number."""
    lines = read_table(spark, base_dir, "seed_lines")
    out = output_dir or workspace(spark, "seed_quarantine")
    sinks.replace_table(X.malformed_seed_lines(lines), out)
    return X.read_zone_seeds(lines, rules)


def read_seed_file(spark: SparkSession, path: str, separator: str = "|", rules: Rules = DEFAULT_RULES,
                   output_dir: str | None = None) -> DataFrame:
    """Seed rows of the delimited file at ``path``; malformed records go to a quarantine
    table with their number."""
    records = materialize(seed_files.read_seed_records(spark, path, separator))
    sinks.replace_table(seed_files.malformed_records(records), output_dir or workspace(spark, "seed_quarantine"))
    return seed_files.seeds_of_records(records, rules)


def resolve_pages(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each seed URL with its latest successful page, flagged when missing."""
    frontier = _seeds(spark, base_dir, rules).select("url")
    return X.resolve_pages(frontier, _pages(spark, base_dir))


def extract_links(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.extract_links(_pages(spark, base_dir))


def _results(seeds: DataFrame, pages: DataFrame) -> DataFrame:
    """The links of all seeds' result pages, stored: the archive is parsed once for all steps."""
    return materialize(X.result_pages(seeds, pages))


def follow_pagination(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES,
                      output_dir: str | None = None) -> DataFrame:
    """Links of the kept result pages; next-page URLs the archive lacks are listed."""
    seeds, pages = _seeds(spark, base_dir, rules), read_table(spark, base_dir, "page_archive")
    result = _results(seeds, spread(pages))
    served = pages.filter(X.successful(pages)).select("url")
    out = output_dir or workspace(spark, "missing_next_pages")
    sinks.replace_table(X.next_page_urls(result, rules).join(served, "url", "left_anti"), out)
    return X.follow_pagination(result, rules)


def extract_embedded_json(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.extract_embedded_json(_pages(spark, base_dir))


def extract_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.extract_features(_pages(spark, base_dir))


def tag_provenance(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    seeds = _seeds(spark, base_dir, rules)
    return X.tag_provenance(seeds, X.follow_pagination(_results(seeds, _pages(spark, base_dir)), rules))


def found_adverts(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES) -> tuple[DataFrame, DataFrame]:
    """All advert links with their provenance, and the adverts of those whose page is in the archive."""
    seeds, pages = _seeds(spark, base_dir, rules), _pages(spark, base_dir)
    result = _results(seeds, pages)
    return X.tag_provenance(seeds, X.follow_pagination(result, rules)), X.link_pages(seeds, pages, result, rules)


def links_per_seed(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    seeds = _seeds(spark, base_dir, rules)
    return X.links_per_seed(seeds, _results(seeds, _pages(spark, base_dir)), rules)


def missing_pages(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    seeds, pages = _seeds(spark, base_dir, rules), read_table(spark, base_dir, "page_archive")
    return X.missing_pages(seeds, pages, _results(seeds, spread(pages)), rules)


def extract_adverts(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES,
                    output_dir: str | None = None, seed_file: str | None = None,
                    separator: str = "|") -> DataFrame:
    """Crawl job: seeds and archive to staged advert documents.

    The seeds come from the delimited file ``seed_file`` if given, else from the table ``seed_lines``.

    Writes, below ``output_dir``: ``adverts/`` the adverts found, ``staged/`` the
    same as one JSON document per line, partitioned by micro-zone, ``misses/`` every
    URL that the crawl needs and the archive lacks (seeds, result pages and
    adverts), ``seed_quarantine/`` malformed seed lines. All replace those of the
    previous crawl. Returns the adverts.
    """
    out = output_dir or workspace(spark, "extract_adverts")
    if seed_file:
        seeds = read_seed_file(spark, seed_file, separator, rules, f"{out}/seed_quarantine")
    else:
        seeds = read_zone_seeds(spark, base_dir, rules, f"{out}/seed_quarantine")
    pages = read_table(spark, base_dir, "page_archive")
    result = _results(seeds, spread(pages))
    adverts = sinks.replace_table(X.link_pages(seeds, spread(pages), result, rules), f"{out}/adverts")
    sinks.replace_table(X.missing_pages(seeds, pages, result, rules), f"{out}/misses")
    staging.write_staged_documents(X.render_documents(adverts), f"{out}/staged")
    return adverts
