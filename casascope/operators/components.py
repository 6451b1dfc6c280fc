"""Connected components of an edge table, as joins and grouped minima.

Alternates two rewiring steps until nothing changes: each node first links its
larger neighbours to the smallest node it knows, then its smaller ones. Every
component ends as a star around its smallest node, after a number of rounds that
grows with the logarithm of its size. Edges always lead from the larger to the smaller node.
Grouped minima combine before the shuffle, and the links of one node can be split over tasks.
Each round is stored as a table, which cuts the lineage and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casascope.session import materialize


def _smallest(edges: DataFrame) -> DataFrame:
    """(``node``, ``least``): the smallest neighbour of every node that has a smaller one.

    Dealt anew after the grouping, so that a join shuffles both of its sides by itself and
    can split a node of very many links at run time.
    """
    return edges.groupBy("node").agg(F.min("other").alias("least")).hint("rebalance")


def _large_star(edges: DataFrame) -> DataFrame:
    """Links each node's larger neighbours to the smallest node it knows, itself included."""
    smallest = _smallest(edges).withColumnRenamed("node", "other")
    return edges.join(smallest, "other", "left").select("node", F.coalesce("least", "other").alias("other")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Links each node and its smaller neighbours to the smallest of these."""
    rewired = edges.join(_smallest(edges), "node")
    return (
        rewired.select(F.col("other").alias("node"), F.col("least").alias("other"))
        .union(rewired.select("node", F.col("least").alias("other")))
        .where(F.col("node") > F.col("other"))
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node that an edge joins to a smaller one.

    ``edges`` has two columns of one orderable type, in any order and with repeats;
    edges with a null end or from a node to itself say nothing and are dropped. The
    component is named by its smallest node, which has no row of its own.
    """
    a, b = (F.col(c) for c in edges.columns)
    edges = materialize(
        edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
        .where(a.isNotNull() & b.isNotNull() & (a != b))
        .distinct()
    )
    state = None
    while True:
        before, state = state, edges.agg(
            F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))
        ).first()
        if state == before or not state[0]:
            return edges.select("node", F.col("other").alias("component"))
        edges = materialize(_small_star(_large_star(edges)))
