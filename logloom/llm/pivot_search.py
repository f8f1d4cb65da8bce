"""Exact top-k search by inner product: a Voronoi join of queries and vectors.

Vectors belong to the cell of their nearest pivot, queries to the group of
theirs. A few numbers about each cell (its radius and its closest vectors) and
each group (its radius and its longest query) bound every score between them.
From these bounds follows a score that the k best vectors of each query in a
group surely reach, and hence which vectors the group may need. Only those are
sent to the group, where blocks of scores are computed with matrix products.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.llm.components import saved

#: Pivots for the vectors; the pivots of the query groups are the first of them.
PIVOTS = 64
#: Queries that one group should hold on average. More queries make more groups.
GROUP_QUERIES = 1024
#: Vectors of one group that a task should compare. More vectors make more tasks.
TASK_VECTORS = 50_000


def integer_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """Columns ``id`` and ``v`` (components times ``scale``, rounded down); unusable vectors are left out.

    A vector is unusable when it is NULL or empty, or holds NULL, NaN or an infinite value.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col(id_col).isNotNull() & (F.size(vector_col) > 0) & finite
    v = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    return vectors.where(usable).select(F.col(id_col).cast("long").alias("id"), v.cast("array<long>").alias("v"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of the given width; shorter vectors end in zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False)
    if (lengths == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(lengths), width), dtype=np.int64)
    out[np.arange(width) < lengths[:, None]] = values
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer inner products; doubles are exact as long as no sum passes 2**53."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if most < 2**53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def _nearest(pivots: np.ndarray, width: int):
    """Per vector: number of its nearest pivot, distance to it, and its length."""
    centres = pivots.astype(np.float64)

    def assign(batches):
        for batch in batches:
            v = _matrix(batch.column(1), width).astype(np.float64)
            squares = (v**2).sum(axis=1)
            far = squares[:, None] - 2 * (v @ centres.T) + (centres**2).sum(axis=1)
            cell = far.argmin(axis=1)
            distance = np.sqrt(((v - centres[cell]) ** 2).sum(axis=1))
            columns = [batch.column(0), batch.column(1), pa.array(cell, pa.int32()), pa.array(distance), pa.array(np.sqrt(squares))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "v", "cell", "distance", "norm"])

    return assign


_ASSIGNED = "id long, v array<long>, cell int, distance double, norm double"


def _least_distances(cells: DataFrame, groups: DataFrame, pivots: np.ndarray, k: int) -> dict[int, list[float]]:
    """For each query group and cell, the distance from the pivot at which vectors begin to matter."""
    centres = pivots.astype(np.float64)
    norms = np.linalg.norm(centres, axis=1)
    near = {row.cell: row.near for row in cells.collect()}  # at most one row for each pivot
    out = {}
    for row in groups.collect():
        middle = centres @ centres[row.cell]
        spread = row.radius * norms
        # k others reach this score whatever the query; one more, as the query itself may be among them
        surely = sorted((middle[c] - spread[c] - row.longest * d for c, ds in near.items() for d in ds), reverse=True)
        floor = surely[k] if len(surely) > k else -np.inf
        with np.errstate(divide="ignore", invalid="ignore"):
            least = (floor - middle - spread) / max(row.longest, 1e-300)
        # a small margin for rounding
        out[row.cell] = np.where(np.isfinite(least), least - 1e-6 * (1 + np.abs(least)), -np.inf).tolist()
    return out


def _best(scores: np.ndarray, ids: np.ndarray, own: np.ndarray, k: int):
    """Row, id and score of the k best columns of each row but its own, and of all that tie with the last of them."""
    scores = np.where(ids[None, :] == own[:, None], np.iinfo(np.int64).min, scores)
    if scores.shape[1] > k:
        enough = np.partition(scores, scores.shape[1] - k, axis=1)[:, scores.shape[1] - k]
        row, column = np.nonzero(scores >= enough[:, None])
    else:
        row, column = np.nonzero(np.ones(scores.shape, dtype=bool))
    other = ids[column] != own[row]
    row, column = row[other], column[other]
    return row, ids[column], scores[row, column]


def _keep(row, ids, scores, k):
    order = np.lexsort((ids, -scores, row))
    row, ids, scores = row[order], ids[order], scores[order]
    first = np.searchsorted(row, row)
    keep = np.arange(len(row)) - first < k
    return row[keep], ids[keep], scores[keep]


def _solve(width: int, k: int):
    """Top k within each unit; its queries come first, then its vectors stream by."""

    def flush(queries, best):
        row, ids, scores = best
        return pa.RecordBatch.from_arrays([pa.array(queries[row]), pa.array(ids), pa.array(scores)], ["query_id", "vec_id", "score"])

    def solve(batches):
        unit, queries, vectors, best = None, None, None, None
        for batch in batches:
            units = batch.column(0).to_numpy()
            roles = batch.column(1).to_numpy()
            ids = batch.column(2).to_numpy()
            v = _matrix(batch.column(3), width)
            edges = np.flatnonzero((np.diff(units) != 0) | (np.diff(roles) != 0)) + 1
            for begin, end in zip([0, *edges.tolist()], [*edges.tolist(), len(ids)]):
                if units[begin] != unit:
                    if best is not None and len(best[0]):
                        yield flush(queries, best)
                    unit, queries, vectors = units[begin], np.zeros(0, dtype=np.int64), np.zeros((0, width), dtype=np.int64)
                    best = tuple(np.zeros(0, dtype=np.int64) for _ in range(3))
                if roles[begin] == 0:
                    queries, vectors = np.append(queries, ids[begin:end]), np.vstack([vectors, v[begin:end]])
                    continue
                for at in range(begin, end, 4096):
                    to = min(end, at + 4096)
                    for q in range(0, len(queries), 512):
                        found = _best(_products(vectors[q : q + 512], v[at:to]), ids[at:to], queries[q : q + 512], k)
                        best = _keep(*(np.append(x, y) for x, y in zip(best, (found[0] + q, *found[1:]))), k)
        if best is not None and len(best[0]):
            yield flush(queries, best)

    return solve


def top_inner_products(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """The k vectors with the highest inner product for each query, by exact search.

    Both tables have ``id`` and ``v`` as :func:`integer_vectors` returns them.
    A vector with the query's own id is no candidate. Ties go to the smaller
    id. Vectors of unlike lengths are compared over their common components.
    A query gets fewer rows where there are fewer candidates, and an empty
    table gives an empty result. Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``.
    """
    spark = vectors.sparkSession
    sizes = vectors.agg(F.count("*"), F.max(F.size("v"))).first()
    asked = queries.agg(F.count("*"), F.max(F.size("v"))).first()
    width = max(sizes[1] or 1, asked[1] or 1)
    chosen = vectors.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).collect()
    pivots = np.zeros((max(1, len(chosen)), width), dtype=np.int64)
    for i, row in enumerate(chosen):
        pivots[i, : len(row.v)] = row.v
    groups = min(len(pivots), -(-max(1, asked[0]) // GROUP_QUERIES))

    data = saved(vectors.select("id", "v").mapInArrow(_nearest(pivots, width), _ASSIGNED))
    asking = saved(queries.select("id", "v").mapInArrow(_nearest(pivots[:groups], width), _ASSIGNED))
    ranked = data.withColumn("place", F.row_number().over(Window.partitionBy("cell", F.pmod(F.xxhash64("id"), F.lit(64))).orderBy("distance")))
    near = ranked.where(F.col("place") <= k + 1).groupBy("cell").agg(F.slice(F.sort_array(F.collect_list("distance")), 1, k + 1).alias("near"))
    reach = asking.groupBy("cell").agg(F.max("distance").alias("radius"), F.max("norm").alias("longest"))
    least = _least_distances(near, reach, pivots, k)
    rows = [(group, cell, x) for group, xs in least.items() for cell, x in enumerate(xs)]
    needs = F.broadcast(spark.createDataFrame(rows, "of int, cell int, least double"))  # at most PIVOTS ** 2 rows

    slices = -(-max(1, sizes[0]) // TASK_VECTORS)
    unit = F.col("of") * slices + F.col("slice")
    sent = data.join(needs, "cell").where("distance >= least").withColumn("slice", F.pmod(F.xxhash64("id"), F.lit(slices)).cast("int"))
    sent = sent.select(unit.alias("unit"), F.lit(1).alias("role"), "id", "v")
    held = asking.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1)))).withColumnRenamed("cell", "of")
    held = held.select(unit.alias("unit"), F.lit(0).alias("role"), "id", "v")
    units = held.unionAll(sent).repartition("unit").sortWithinPartitions("unit", "role")
    found = units.mapInArrow(_solve(width, k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
