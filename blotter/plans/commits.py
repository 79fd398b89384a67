"""Commit records: small marker tables written after the data they vouch for.

A job writes its output first and a commit record second; readers trust
only data named by a complete record (one holding Spark's ``_SUCCESS``
file).  A run that stops half-way leaves no record, so its partial output is
ignored and redone by the next run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.workspace import list_dir, path_exists


def record_paths(spark: SparkSession, folder: str) -> list[str]:
    """Complete commit records under ``folder``, oldest first."""
    return [f"{folder}/{name}" for name in list_dir(spark, folder)
            if not name.startswith(("_", ".")) and path_exists(spark, f"{folder}/{name}/_SUCCESS")]


def write_record(df: DataFrame, folder: str, name: str) -> None:
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def read_records(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    paths = record_paths(spark, folder)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)
