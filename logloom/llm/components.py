"""Connected components of a link table, computed by joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.session import checkpoint_root


def saved(frame: DataFrame) -> DataFrame:
    """Cut the lineage with a copy in the shared checkpoint folder, which outlives lost executors."""
    checkpoint_root(frame.sparkSession)
    return frame.checkpoint()


def with_computed(frame: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are computed once a row, however often later expressions use them.

    Spark would otherwise copy the expressions into each place of use.
    """
    one = F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
    return frame.select("*", F.inline(one))


#: Rows of a few numbers each that every task may hold at once (some tens of MB).
SMALL_ROWS = 1_000_000


def small_or_shuffled(frame: DataFrame) -> DataFrame:
    """Mark a saved table of a few numbers a row for broadcast if it is small; a larger one is joined by shuffling."""
    return F.broadcast(frame) if frame.count() <= SMALL_ROWS else frame


def components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Label every linked node with the smallest node reachable from it.

    Alternates two star steps until the links stop changing: the first ties
    the larger neighbours of each node to its smallest neighbour, the second
    does so for the smaller ones. The number of rounds grows with the
    logarithm of the longest chain. No step gathers the links of a node in
    one row, so a node may have any number of them.

    Returns ``node`` and ``component`` for each node with a link to another;
    links with a NULL end or to the node itself are ignored.
    """
    stars = saved(
        links.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("low"))
        .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("node") != F.col("low")))
        .distinct()
    )
    state = None
    while True:
        both = stars.select("node", F.col("low").alias("other")).unionAll(
            stars.select(F.col("low").alias("node"), F.col("node").alias("other"))
        )
        smallest = both.groupBy("node").agg(F.least("node", F.min("other")).alias("to"))
        outer = both.where("other > node").join(smallest, "node").select(F.col("other").alias("node"), F.col("to").alias("low"))
        outer = outer.where("node != low").distinct()
        smallest = outer.groupBy("node").agg(F.min("low").alias("to"))
        inner = outer.join(smallest, "node").select(F.explode(F.array("node", "low")).alias("node"), F.col("to").alias("low"))
        stars = saved(inner.where("node != low").distinct())
        totals = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if tuple(totals) == state:
            return stars.select("node", F.col("low").alias("component"))
        state = tuple(totals)
