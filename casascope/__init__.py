"""casascope: property-listing analytics on Spark.

Turns archived listing pages and raw advert JSON into typed tables, cleans and
de-duplicates one weekly snapshot, computes outlier-trimmed price benchmarks per
micro-zone and size band, and tracks under-priced homes from one snapshot to the
next. Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
own column expressions, joins, aggregates and windows, so Catalyst plans it and
it runs unchanged from a laptop to a cluster.
"""

from casascope.rules import Band, Rules, DEFAULT_RULES

__all__ = ["Band", "Rules", "DEFAULT_RULES"]
