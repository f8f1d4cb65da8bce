"""Reading the input tables with their fixed schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from logloom.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``; known tables are read with their fixed schema.

    Declaring the schema skips inference. A column that the files lack reads as
    NULL; jobs that store what they read call ``require_schema`` first.
    """
    reader = spark.read
    if name in TABLES:
        reader = reader.schema(TABLES[name])
    return reader.parquet(table_path(tables_dir, name))


def require_schema(spark: SparkSession, tables_dir: str, name: str) -> None:
    """Refuse a table whose files lack columns of its fixed schema, or hold them with other types."""
    found = {field.name: field.dataType for field in spark.read.parquet(table_path(tables_dir, name)).schema}
    wrong = [f"{field.name} {field.dataType.simpleString()}" for field in TABLES[name] if found.get(field.name) != field.dataType]
    if wrong:
        raise ValueError(f"{name} does not hold the columns: {', '.join(wrong)}")


def stream_table(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of parquet files of a known table as a stream."""
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)
