"""A Merkle manifest of a document table: one digest vouches for every document.

The documents of a source are the leaves of a tree, and the roots of the
sources are those of another, whose root stands for the whole table. Nodes are
numbered within their level, so a node's siblings have indices that follow
from its own. On every level the nodes are joined with the first node of their
run through that computed index, and the first nodes emit the parents.

With the siblings on its way up, the root can be worked out again from a single
document. A changed, missing or moved document gives another root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.llm.components import saved

#: Nodes that share a parent.
FAN_OUT = 16


def _nothing() -> Column:
    return F.expr("X''")


def digest(data: Column) -> Column:
    """SHA-256 in 32 bytes."""
    return F.unhex(F.sha2(data, 256))


def as_text(digests: Column) -> Column:
    """Digests in a row as lower-case hexadecimal text."""
    return F.lower(F.hex(digests))


def record_digest(*columns: str | Column) -> Column:
    """The digest of a row: its values one after the other, each with its length in bytes, and ``-`` for NULL."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return digest(F.concat(*parts))


def numbered(nodes: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """Add ``index`` (from 0, in ``order`` within each tree) and ``size`` (nodes of the tree).

    Rows are sorted over the whole cluster, so a tree may span many tasks. The
    sorted copy is saved; only the first place of each tree in each task is joined back.
    """
    ordered = nodes.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
    placed = saved(ordered.withColumn("_place", F.monotonically_increasing_id()))
    placed = placed.withColumn("_task", F.shiftright("_place", 33))
    runs = placed.groupBy(tree, "_task").agg(F.min("_place").alias("_first"), F.count("*").alias("_rows"))
    by_tree = Window.partitionBy(tree)
    before = F.sum("_rows").over(by_tree.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select(tree, "_task", (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"), F.sum("_rows").over(by_tree).alias("size"))
    return placed.join(runs, [tree, "_task"]).withColumn("index", F.col("_place") + F.col("_shift")).drop("_place", "_task", "_shift")


def _parents(nodes: DataFrame) -> DataFrame:
    """The next level: each first node of a run emits the parent, which keeps the digests of its run.

    A tree with one node is complete; its node moves up as it is, with an empty run.
    """
    slot = F.col("index") % FAN_OUT
    first = nodes.where(slot == 0).select("tree", "index", "size")
    siblings = nodes.select("tree", (F.col("index") - slot).alias("index"), F.struct(slot.alias("slot"), "node").alias("sibling"))
    runs = first.join(siblings, ["tree", "index"]).groupBy("tree", "index", "size").agg(F.array_sort(F.collect_list("sibling")).alias("run"))
    run = F.aggregate("run", _nothing(), lambda all_, one: F.concat(all_, one.node))
    done = F.col("size") == 1
    return runs.withColumn("run", run).select(
        "tree",
        (F.col("index") / FAN_OUT).cast("long").alias("index"),
        F.ceil(F.col("size") / FAN_OUT).alias("size"),
        F.when(done, F.col("run")).otherwise(digest(as_text(F.col("run")))).alias("node"),
        F.when(done, _nothing()).otherwise(F.col("run")).alias("run"),
    )


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """All levels above these nodes; the last one holds the root of each tree."""
    size = nodes.agg(F.max("size")).first()[0] or 0
    levels = []
    while size > 1 or not levels:
        nodes = saved(_parents(nodes))
        levels.append(nodes)
        size = -(-size // FAN_OUT)
    return levels


def _step(run: Column, index: Column) -> Column:
    """What stands before and after a node in its run; NULL where the node has no run."""
    place = (index % FAN_OUT * 32).cast("int")
    before, after = F.substring(run, F.lit(1), place), F.substring(run, place + 33, F.lit(32 * FAN_OUT))
    return F.when(F.length(run) > 0, F.struct(before.alias("before"), after.alias("after")))


def _with_steps(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """Add ``steps``, the siblings on the way up, and ``subroot`` from the level above."""
    parents = above.select("tree", F.col("index").alias("_parent"), F.col("run").alias("_run"), F.col("steps").alias("_above"), "subroot")
    joined = nodes.withColumn("_parent", (F.col("index") / FAN_OUT).cast("long")).join(parents, ["tree", "_parent"])
    steps = F.array_compact(F.concat(F.array(_step(F.col("_run"), F.col("index"))), F.col("_above")))
    return joined.withColumn("steps", steps).drop("_parent", "_run", "_above")


def folded(leaf: Column, steps: Column) -> Column:
    """The root that a leaf and its siblings give."""
    return F.aggregate(steps, leaf, lambda node, step: digest(as_text(F.concat(step.before, node, step.after))))


def proof_digest(steps: Column) -> Column:
    """The digest of all siblings on the way from a leaf to the root, left to right."""
    return digest(as_text(F.aggregate(steps, _nothing(), lambda all_, step: F.concat(all_, step.before, step.after))))


def manifest(leaves: DataFrame, source: str, order: str, leaf: str = "leaf") -> DataFrame:
    """Add to each leaf what proves that it belongs to the table.

    ``leaves`` holds a digest in ``leaf`` for each document. Those of a source
    are ordered by ``order``, then by digest, so repeated rows have places of
    their own; the sources are ordered bytewise, with NULL as the first. Adds
    ``subroot`` and ``root``, and ``steps`` for :func:`folded` and
    :func:`proof_digest`. Other columns are kept, except that columns with the
    names of the added ones are replaced. An empty table gives an empty result.
    """
    leaves = leaves.drop("subroot", "root", "steps")
    kept = F.struct(*leaves.columns).alias("row")
    # a tree's name is never NULL: joins would lose it
    tree = F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit("")).alias("tree")
    documents = numbered(leaves.select(tree, F.col(order).alias("order"), F.col(leaf).alias("node"), kept), "tree", ["order", "node"])
    levels = _levels(documents.select("tree", "index", "size", "node"))
    sources = levels[-1].select(F.lit("").alias("all"), F.col("tree").alias("source"), "node")
    sources = saved(numbered(sources, "all", ["source"]).withColumnRenamed("all", "tree"))
    tops = _levels(sources.select("tree", "index", "size", "node"))

    nothing = F.array().cast("array<struct<before:binary,after:binary>>")
    top = tops[-1].first()
    root = F.lit(bytes(top.node) if top else None).cast("binary").alias("root")
    above = tops[-1].withColumns({"steps": nothing, "subroot": F.col("node")})
    for level in reversed(tops[:-1]):
        above = _with_steps(level, above)
    roots = _with_steps(sources, above).select(F.col("source").alias("tree"), "steps", F.col("node").alias("subroot"))
    above = levels[-1].join(roots, "tree")
    for level in reversed(levels[:-1]):
        above = _with_steps(level, above)
    return _with_steps(documents, above).select("row.*", "subroot", root, "steps")
