"""State tables versioned by micro-batch id, on any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType


#: Marks a completely written version; Spark's own marker can be turned off.
COMPLETE = "/_complete"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def committed_versions(spark: SparkSession, root: str, prefix: str = "v=") -> list[int]:
    """Batch ids with a completely written version under ``root``."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            if fs.exists(status.getPath().suffix(COMPLETE)):
                out.append(int(name[len(prefix):]))
    return sorted(out)


def subfolders(spark: SparkSession, root: str) -> list[str]:
    """The folders directly under ``root``; none where it does not exist."""
    fs, p = _fs(spark, root)
    return sorted(s.getPath().toString() for s in fs.listStatus(p) if s.isDirectory()) if fs.exists(p) else []


def version_path(root: str, batch_id: int, prefix: str = "v=") -> str:
    return f"{root}/{prefix}{int(batch_id)}"


def previous(spark: SparkSession, root: str, batch_id: int, schema: StructType) -> DataFrame:
    """The latest version written by an earlier batch, or an empty frame."""
    older = [v for v in committed_versions(spark, root) if v < batch_id]
    if not older:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_path(root, older[-1]))


def latest(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    versions = committed_versions(spark, root)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_path(root, versions[-1]))


def write_version(df: DataFrame, root: str, batch_id: int) -> DataFrame:
    """Write (or rewrite, on replay) the version of ``batch_id`` and return it read back."""
    path = version_path(root, batch_id)
    df.write.mode("overwrite").parquet(path)
    fs, folder = _fs(df.sparkSession, path)
    fs.create(folder.suffix(COMPLETE)).close()
    return df.sparkSession.read.schema(df.schema).parquet(path)


def all_versions(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """Every committed version in one scan, with its batch id as column ``batch_id``."""
    from pyspark.sql import functions as F

    versions = committed_versions(spark, root)
    if not versions:
        return spark.createDataFrame([], schema).withColumn("batch_id", F.lit(0).cast("long"))
    frame = spark.read.schema(StructType([*schema.fields, StructField("v", LongType())])).option("basePath", root).parquet(f"{root}/v=*")
    return frame.filter(F.col("v").isin(versions)).withColumnRenamed("v", "batch_id")
