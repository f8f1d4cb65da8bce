"""Running aggregates in a global or per-key order without a single-task window.

A window ordered over all rows (or over all rows of one hot key) runs in one
task. Instead rows are cut into *blocks* that are contiguous in the order:

1. each row gets a block id, a deterministic, order-preserving function of its
   time (``time_splits`` draws balanced boundaries from approximate quantiles,
   so bursts do not make giant blocks); keys too small to fill a block stay
   whole (``large_keys``), or there would be as many blocks as rows;
2. rows are hash-partitioned once by ``(keys, block)`` and checkpointed to
   the shared checkpoint folder: the per-block totals and the in-block window
   both read that copy (which keeps its partitioning, so neither shuffles
   again), upstream parsing runs once, and a lost executor recovers from the
   checkpoint instead of the raw input;
3. exclusive prefix totals over the small block table give each block its
   offsets, which are joined back (broadcast when small, as AQE decides);
4. an in-block window adds the running values within the block.

Count, sum, min and max all combine this way.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.session import checkpoint_root

DEFAULT_ROWS_PER_BLOCK = 200_000
MAX_BLOCKS = 100_000
# Smallest block worth its own task when blocks are added to occupy every core.
MIN_ROWS_PER_BLOCK = 10_000

_COMBINE = {
    "sum": lambda prev, run: F.coalesce(prev, F.lit(0)) + F.coalesce(run, F.lit(0)),
    "min": lambda prev, run: F.least(prev, run),
    "max": lambda prev, run: F.greatest(prev, run),
}
_AGG = {"sum": F.sum, "min": F.min, "max": F.max}


def time_splits(
    frame: DataFrame,
    time: str,
    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
    max_blocks: int = MAX_BLOCKS,
) -> list[float]:
    """Balanced block boundaries (epoch microseconds) for ``frame``'s time column.

    Two cheap actions that read the time column only: a row count and an
    approximate quantile sketch. There are enough blocks for ``rows_per_block``
    rows each and, when the data allows blocks of at least
    ``MIN_ROWS_PER_BLOCK`` rows, at least one per core of the session, so the
    in-block windows use the whole cluster. At most ``max_blocks`` boundaries
    reach the driver, which bounds the block tables built from them.
    """
    n = frame.count()
    cores = frame.sparkSession.sparkContext.defaultParallelism
    by_size = -(-n // max(1, int(rows_per_block)))
    by_cores = min(int(cores), n // MIN_ROWS_PER_BLOCK)
    blocks = max(1, min(int(max_blocks), max(by_size, by_cores)))
    if blocks == 1:
        return []
    probs = [i / blocks for i in range(1, blocks)]
    us = frame.select(F.unix_micros(F.col(time)).cast("double").alias("_us")).na.drop()
    cuts = us.approxQuantile("_us", probs, 0.1 / blocks)
    return sorted(set(cuts))


def large_keys(frame: DataFrame, keys: list[str], splits: list[float]) -> list[int]:
    """Hashes of the keys with more rows than an average block: at most one per block.

    A hash shared with a smaller key only cuts that key into blocks too.
    """
    if not keys or not splits:
        return []
    most = frame.count() / (len(splits) + 1)
    sizes = frame.groupBy(F.xxhash64(*keys).alias("_key")).count()
    return [r["_key"] for r in sizes.where(F.col("count") > most).collect()]


def with_block(df: DataFrame, time: Column, splits: list[float], name: str = "block", keys=(), large: list[int] | None = None) -> DataFrame:
    """Add the block id of ``time`` (an int, non-decreasing in time).

    With ``large`` only these ``keys`` are cut into blocks, and any other is one block.
    """
    if keys and large is not None:
        whole = ~F.xxhash64(*keys).isin(large) if large else F.lit(True)
        return with_block(df, time, splits, name).withColumn(name, F.when(whole, 0).otherwise(F.col(name)))
    if not splits:
        return df.withColumn(name, F.lit(0))
    tmp = f"_{name}_us"
    bucketizer = Bucketizer(
        splits=[float("-inf")] + list(splits) + [float("inf")],
        inputCol=tmp,
        outputCol=f"_{name}_raw",
        handleInvalid="keep",
    )
    out = bucketizer.transform(df.withColumn(tmp, F.unix_micros(time).cast("double")))
    return out.withColumn(name, F.col(f"_{name}_raw").cast("int")).drop(tmp, f"_{name}_raw")


def running(
    df: DataFrame,
    keys: list[str],
    block: str,
    order: list[Column | str],
    specs: dict[str, tuple[str, Column | str]],
    include_current: bool = True,
) -> DataFrame:
    """Add running aggregates ``{out: (kind, value)}`` in ``order`` within ``keys``.

    ``kind`` is ``sum``, ``min`` or ``max``. Rows must already carry ``block``,
    a non-decreasing function of the order within each key. With
    ``include_current`` false the values cover earlier rows only.
    """
    values = {out: (kind, F.col(v) if isinstance(v, str) else v) for out, (kind, v) in specs.items()}
    part = [*keys, block]
    checkpoint_root(df.sparkSession)
    # the values are derived after the copy, so that they are neither shuffled with it nor stored
    x = df.repartition(*part).checkpoint()
    x = x.withColumns({f"_v_{out}": v for out, (_, v) in values.items()})

    per_block = x.groupBy(*part).agg(*[_AGG[k](f"_v_{o}").alias(f"_b_{o}") for o, (k, _) in values.items()])
    before = Window.partitionBy(*keys).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_block.select(
        *part, *[_AGG[k](f"_b_{o}").over(before).alias(f"_p_{o}") for o, (k, _) in values.items()]
    )

    upper = Window.currentRow if include_current else -1
    within = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, upper)
    in_block = x.withColumns({f"_r_{o}": _AGG[k](f"_v_{o}").over(within) for o, (k, _) in values.items()})
    joined = in_block.join(offsets, part, "left")
    result = joined.withColumns(
        {o: _COMBINE[k](F.col(f"_p_{o}"), F.col(f"_r_{o}")) for o, (k, _) in values.items()}
    )
    drop = [f"_{p}_{o}" for o in values for p in ("v", "r", "p")]
    return result.drop(*drop)
