"""The manifest of a table against one built node by node."""

import hashlib

import pytest
from pyspark.sql import functions as F

from logloom.llm import merkle


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def record(*values):
    texts = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values]
    return h(*texts)


def grown(nodes):
    """The root of a list of nodes, and for each the (before, after) of its run on every level."""
    steps = [[] for _ in nodes]
    below = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        parents, under = [], []
        for at in range(0, len(nodes), 16):
            run = nodes[at : at + 16]
            for place in range(len(run)):
                for leaf in below[at + place]:
                    steps[leaf].append((run[:place], run[place + 1 :]))
            parents.append(h(*run))
            under.append([leaf for own in below[at : at + 16] for leaf in own])
        nodes, below = parents, under
    return nodes[0], steps


@pytest.fixture(scope="module")
def rows():
    counts = {None: 1, "": 2, "a": 16, "b": 17, "hot": 300, "é": 40, "z\U0001f600": 3, **{f"s{i}": 1 for i in range(20)}}
    sources = [source for source, count in counts.items() for _ in range(count)]
    out = [((i * 7919) % 100_003, source, None if i % 9 == 0 else f"Text {i}é") for i, source in enumerate(sources)]
    return out + [(1_000_000, "hot", "x" * 300_000)]


@pytest.mark.parametrize("times", [1, 2])
def test_manifest_equals_one_built_by_hand(spark, rows, times):
    rows = rows * times  # repeated rows are leaves of their own
    table = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumns({"size": F.lit("x"), "index": F.lit("y"), "root": F.lit("z")})
    leaves = table.withColumn("leaf", merkle.record_digest("doc_id", "source", "text"))
    proved = merkle.manifest(leaves, "source", "doc_id")
    assert {"size", "index"} <= set(proved.columns)
    columns = [merkle.as_text(c) for c in (F.col("leaf"), F.col("subroot"), F.col("root"), merkle.proof_digest(F.col("steps")), merkle.folded(F.col("leaf"), F.col("steps")))]
    found = sorted(tuple(r) for r in proved.select("doc_id", *columns).collect())

    by_source = {}
    for row in sorted(rows, key=lambda r: r[0]):
        by_source.setdefault(row[1], []).append((row[0], record(*row)))
    order = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {source: grown([leaf for _, leaf in by_source[source]]) for source in order}
    root, tops = grown([trees[source][0] for source in order])
    want = []
    for source, top in zip(order, tops):
        subroot, steps = trees[source]
        for (doc_id, leaf), own in zip(by_source[source], steps):
            proof = h(*(x for before, after in own + top for x in (*before, *after)))
            want.append((doc_id, leaf, subroot, root, proof, root))
    assert found == sorted(want)


def test_any_change_leads_to_another_root(spark, rows):
    leaves = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("leaf", merkle.record_digest("doc_id", "source", "text"))
    proved = merkle.manifest(leaves, "source", "doc_id")
    other = merkle.record_digest("doc_id", "source", F.concat(F.coalesce("text", F.lit("")), F.lit(" ")))
    assert proved.where(merkle.folded(other, F.col("steps")) == F.col("root")).count() == 0


def test_empty_table(spark):
    leaves = spark.createDataFrame([], "doc_id long, source string, leaf binary")
    assert merkle.manifest(leaves, "source", "doc_id").collect() == []
