"""Mining hard negatives: the best-scoring vectors of other labels below each positive.

Vectors are filed in a multiway tree. Each node has some split points, and a
vector goes to the nearest one. For every split point the node also stores the
least and greatest distance to the vectors under each of its siblings. A search
wants scores in a window. Raised by one coordinate so that all have the same
length, vectors with such scores lie in an annulus around the query; a sibling
whose range of distances cannot meet it is left out. In the leaves that remain
all scores are computed, so the results are exact.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.llm.components import saved

#: Split points of a node.
BRANCHES = 16
#: Vectors that the tree is planned on. All others are filed in it as well.
SAMPLE = 4096
#: Vectors that a leaf should hold on average, and that a task compares at once; a larger leaf has several tasks.
LEAF_VECTORS, TASK_VECTORS = 2_000, 20_000
#: Queries and vectors in one matrix product.
BLOCK = 1024

_NO_SCORE = np.iinfo(np.int64).min


@dataclass
class Node:
    """Split points with a subtree each; a subtree is another node or the number of a leaf."""

    points: np.ndarray
    below: list[Node | int] = field(default_factory=list)
    number: int = 0
    # distances of split point i to the vectors under j, set once all vectors are filed
    least: np.ndarray | None = None
    most: np.ndarray | None = None


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a**2).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b**2).sum(axis=1)
    return np.sqrt(np.maximum(squares, 0))


def _split_points(sample: np.ndarray, count: int) -> np.ndarray:
    """Distinct points far from one another: each next one is the farthest from those chosen."""
    chosen = [0]
    nearest = _distances(sample, sample[:1])[:, 0]
    rounding = 1e-6 * (1 + np.linalg.norm(sample[0]))
    while len(chosen) < count and nearest.max() > rounding:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, _distances(sample, sample[chosen[-1:]])[:, 0])
    return sample[chosen]


class Tree:
    """The tree over all vectors; small enough to send to every task."""

    def __init__(self, sample: np.ndarray, leaves: int):
        self.nodes: list[Node] = []
        self.leaves = 0
        self.root = self._grown(sample, leaves)

    def _grown(self, sample: np.ndarray, leaves: float) -> Node | int:
        # no more branches than leaves are wanted, as every query may have to visit them all
        points = _split_points(sample, min(BRANCHES, round(leaves))) if len(sample) >= 2 * BRANCHES else []
        if len(points) < 2:
            self.leaves += 1
            return self.leaves - 1
        node = Node(points, number=len(self.nodes))
        self.nodes.append(node)
        nearest = _distances(sample, node.points).argmin(axis=1)
        node.below = [self._grown(sample[nearest == i], leaves * np.mean(nearest == i)) for i in range(len(node.points))]
        return node

    def file(self, vectors: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int, np.ndarray, np.ndarray]]]:
        """The leaf of each vector, and for the nodes passed the range of distances from their split points to each subtree."""
        leaf, ranges = np.zeros(len(vectors), dtype=np.int32), []
        waiting = [(self.root, np.arange(len(vectors)))]
        while waiting:
            place, rows = waiting.pop()
            if isinstance(place, int):
                leaf[rows] = place
                continue
            far = _distances(vectors[rows], place.points)
            nearest = far.argmin(axis=1)
            for j in np.unique(nearest).tolist():
                own = far[nearest == j]
                ranges.append((place.number, j, own.min(axis=0), own.max(axis=0)))
                waiting.append((place.below[j], rows[nearest == j]))
        return leaf, ranges

    def set_ranges(self, rows) -> None:
        for node in self.nodes:
            node.least = np.full((len(node.points),) * 2, np.inf)
            node.most = np.full((len(node.points),) * 2, -np.inf)
        for row in rows:
            self.nodes[row.node].least[row.point, row.branch] = row.least
            self.nodes[row.node].most[row.point, row.branch] = row.most

    def reached(self, vectors: np.ndarray, inner: np.ndarray, outer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row and leaf wherever a leaf may hold vectors between these distances of a query."""
        found = []
        waiting = [(self.root, np.arange(len(vectors)))]
        while waiting:
            place, rows = waiting.pop()
            if isinstance(place, int):
                found.append((rows, np.full(len(rows), place, dtype=np.int32)))
                continue
            far = _distances(vectors[rows], place.points)
            for j, below in enumerate(place.below):
                # by the triangle inequality, from every split point i
                closest = np.maximum(place.least[:, j] - far, far - place.most[:, j]).max(axis=1)
                farthest = (far + place.most[:, j]).min(axis=1)
                meets = (closest <= outer[rows]) & (farthest >= inner[rows])
                if meets.any():
                    waiting.append((below, rows[meets]))
        if not found:
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int32)
        return np.concatenate([rows for rows, _ in found]), np.concatenate([leaf for _, leaf in found])


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of the given width; shorter vectors end in zeros."""
    out = np.zeros((len(column), width), dtype=np.int64)
    lengths = np.diff(column.offsets.to_numpy())
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Integer inner products; doubles hold them exactly as long as none can pass 2**53."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64) if most < 2**53 else a @ b.T


@dataclass
class Guide:
    """What tells a query where to look: the tree, and the sampled vectors themselves."""

    width: int
    square: float  # of the longest vector
    ids: np.ndarray
    labels: np.ndarray
    sample: np.ndarray
    tree: Tree | None = None

    def raised(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors with one more coordinate, which gives all of them the same length."""
        vectors = vectors.astype(np.float64)
        missing = np.maximum(self.square - (vectors**2).sum(axis=1), 0)
        return np.column_stack([vectors, np.sqrt(missing)])

    def least_score(self, ids, labels, v, low, high, same: bool, k: int) -> np.ndarray:
        """A score that the k best in each window surely reach, as k sampled vectors do."""
        if len(self.sample) < k:
            return low
        scores = _scores(v, self.sample)
        usable = _usable(scores, ids, labels, low, high, self.ids, self.labels, same)
        at = len(self.sample) - k
        return np.maximum(low, np.partition(np.where(usable, scores, _NO_SCORE), at, axis=1)[:, at])

    def leaves(self, v: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row and leaf wherever a leaf may hold scores between ``low`` and ``high``."""
        level = np.column_stack([v.astype(np.float64), np.zeros(len(v))])
        # the square of the distance to x is |q|**2 + |x|**2 - 2 * score, and all |x| are alike
        both = (level**2).sum(axis=1) + self.square
        inner, outer = (np.sqrt(np.maximum(both - 2 * score.astype(np.float64), 0)) for score in (high, low))
        slack = 1e-6 * (1 + np.sqrt(both))  # for rounding
        return self.tree.reached(level, inner - slack, outer + slack)


def _usable(scores, ids, labels, low, high, other_ids, other_labels, same: bool) -> np.ndarray:
    """Which scores lie in the window of their row and belong to another vector of the right label."""
    fits = (scores >= low[:, None]) & (scores <= high[:, None]) & (other_ids != ids[:, None])
    return fits & ((other_labels == labels[:, None]) == same)


class Index:
    """A saved table of vectors with their leaves, and the guide to them."""

    def __init__(self, vectors: DataFrame):
        """``vectors`` has ``id``, ``label`` and ``v`` (array of long), none of them NULL."""
        square = F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
        rows, width, longest = vectors.agg(F.count("*"), F.max(F.size("v")), F.max(square)).first()
        width = max(1, width or 1)
        chosen = vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).collect()
        sample = _matrix(pa.array([row.v for row in chosen], pa.list_(pa.int64())), width)
        ids, labels = (np.array([row[name] for row in chosen], dtype=np.int64) for name in ("id", "label"))
        guide = Guide(width, longest or 0.0, ids, labels, sample)
        guide.tree = Tree(guide.raised(sample), -(-rows // LEAF_VECTORS))

        def file(batches):
            for batch in batches:
                leaf, _ = guide.tree.file(guide.raised(_matrix(batch.column(2), width)))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf)], ["id", "label", "v", "leaf"])

        def measure(batches):
            for batch in batches:
                for node, branch, least, most in guide.tree.file(guide.raised(_matrix(batch.column(0), width)))[1]:
                    place = [np.full(len(least), x, dtype=np.int32) for x in (node, branch)]
                    columns = [*place, np.arange(len(least), dtype=np.int32), least, most]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["node", "branch", "point", "least", "most"])

        self.guide = guide
        self.vectors = saved(vectors.select("id", "label", "v").mapInArrow(file, "id long, label long, v array<long>, leaf int"))
        ranges = self.vectors.select("v").mapInArrow(measure, "node int, branch int, point int, least double, most double")
        # as many rows as the tree, planned on SAMPLE vectors, has pairs of split points
        guide.tree.set_ranges(ranges.groupBy("node", "branch", "point").agg(F.min("least").alias("least"), F.max("most").alias("most")).collect())
        self.slices = np.ones(guide.tree.leaves, dtype=np.int32)
        for row in self.vectors.groupBy("leaf").count().collect():  # one row a leaf
            self.slices[row.leaf] = -(-row["count"] // TASK_VECTORS)

    def best(self, queries: DataFrame, same: bool, k: int) -> DataFrame:
        """The k best-scoring vectors of the same label, or of other labels, between ``low`` and ``high``.

        ``queries`` has ``id``, ``label``, ``v``, ``low`` and ``high``. Returns
        ``id``, ``high``, ``rank``, ``other`` and ``score``; ties go to the smaller id.
        """
        slices, width = self.slices, self.guide.width
        first = np.cumsum(slices) - slices
        plan = self.vectors.sparkSession.sparkContext.broadcast(self.guide)  # SAMPLE vectors, some MB

        def send(batches):
            guide = plan.value
            for whole in batches:
                for begin in range(0, len(whole), BLOCK):
                    batch = whole.slice(begin, BLOCK)
                    ids, labels, low, high = (batch.column(i).to_numpy() for i in (0, 1, 3, 4))
                    v = _matrix(batch.column(2), width)
                    low = guide.least_score(ids, labels, v, low, high, same, k)
                    row, leaf = guide.leaves(v, low, high)
                    parts = slices[leaf]
                    part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
                    row, unit = np.repeat(row, parts), np.repeat(first[leaf], parts) + part
                    for at in range(0, len(row), BLOCK):
                        some = pa.array(row[at : at + BLOCK])
                        columns = [pa.array(unit[at : at + BLOCK], pa.int64()), pa.array(np.ones(len(some), dtype=np.int32)),
                                   *(column.take(some) for column in (*batch.columns[:3], pa.array(low), batch.column(4)))]
                        yield pa.RecordBatch.from_arrays(columns, ["unit", "role", "id", "label", "v", "low", "high"])

        def solve(batches):
            """The vectors of a unit come first and are kept; the queries stream by."""
            unit, held = None, []
            for whole in batches:
                units, roles = whole.column(0).to_numpy(), whole.column(1).to_numpy()
                edges = np.flatnonzero((np.diff(units) != 0) | (np.diff(roles) != 0)) + 1
                for begin, end in zip([0, *edges.tolist()], [*edges.tolist(), len(units)]):
                    if units[begin] != unit:
                        unit, held = units[begin], []
                    for at in range(begin, end, BLOCK):
                        rows = whole.slice(at, min(BLOCK, end - at))
                        block = (rows.column(2).to_numpy(), rows.column(3).to_numpy(), _matrix(rows.column(4), width))
                        if roles[begin] == 0:
                            held.append(block)
                        elif held:
                            yield _answers(*block, rows.column(5).to_numpy(), rows.column(6).to_numpy(), held, same, k)

        place = F.element_at(F.lit(first.tolist()), F.col("leaf") + 1), F.element_at(F.lit(slices.tolist()), F.col("leaf") + 1)
        unit = (place[0] + F.pmod(F.xxhash64("id"), place[1])).cast("long").alias("unit")
        nothing = F.lit(None).cast("long")
        data = self.vectors.select(unit, F.lit(0).alias("role"), "id", "label", "v", nothing.alias("low"), nothing.alias("high"))
        sent = queries.select("id", "label", "v", "low", "high").mapInArrow(send, data.schema)
        units = data.unionAll(sent).repartition("unit").sortWithinPartitions("unit", "role", "id")
        found = units.mapInArrow(solve, "id long, high long, other long, score long")
        best = Window.partitionBy("id", "high").orderBy(F.desc("score"), "other")
        return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("id", "high", "rank", "other", "score")


def _answers(ids, labels, v, low, high, held, same: bool, k: int) -> pa.RecordBatch:
    """The k best vectors of a unit for each query; equal scores are taken in the order of the ids."""
    # the windows of one query stand side by side and share its scores
    _, rows, own = np.unique(ids, return_index=True, return_inverse=True)
    best = [np.zeros(0, dtype=np.int64) for _ in range(3)]
    for others, their_labels, vectors in held:
        scores = _scores(v[rows], vectors)[own]
        row, column = np.nonzero(_usable(scores, ids, labels, low, high, others, their_labels, same))
        row, score, other = (np.append(x, y) for x, y in zip(best, (row, scores[row, column], others[column])))
        order = np.lexsort((other, -score, row))
        row, score, other = row[order], score[order], other[order]
        keep = np.arange(len(row)) - np.searchsorted(row, row) < k
        best = [row[keep], score[keep], other[keep]]
    row, score, other = best
    return pa.RecordBatch.from_arrays([pa.array(ids[row]), pa.array(high[row]), pa.array(other), pa.array(score)], ["id", "high", "other", "score"])


def mine(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """Hard negatives for each anchor and each of its best positives.

    ``vectors`` has ``id``, ``label`` and ``v`` (array of long), and
    ``anchors`` some of its rows. An anchor's positives are the other vectors
    of its label with the highest inner products. Their negatives are the
    highest-scoring vectors of other labels whose score is between
    ``least_percent`` of the positive's and the positive's own, so a positive
    with a negative score has none. Ties go to the smaller id. Where fewer
    vectors qualify, fewer rows come back; an empty table gives none.
    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``.
    """
    index = Index(vectors.where("id IS NOT NULL AND label IS NOT NULL AND v IS NOT NULL"))
    asked = saved(anchors.select("id", "label", "v"))
    whole = [F.lit(_NO_SCORE + 1).alias("low"), F.lit(-(_NO_SCORE + 1)).alias("high")]
    close = saved(index.best(asked.select("*", *whole), True, positives).select("id", F.col("other").alias("positive_id"), F.col("score").alias("high")))
    # 100 * negative >= least_percent * positive, in whole numbers
    low = F.expr(f"(high * {int(least_percent)} + 99) div 100").alias("low")
    windows = close.where("high >= 0").select("id", "high", low).distinct()
    far = index.best(asked.join(windows, "id"), False, negatives)
    pairs = close.join(far, ["id", "high"])
    return pairs.select(F.col("id").alias("anchor_id"), "positive_id", "rank", F.col("other").alias("negative_id"), F.col("high").alias("positive_score"), F.col("score").alias("negative_score"))
