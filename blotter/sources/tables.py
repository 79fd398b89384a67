"""Parquet tables of a dataset folder.

A dataset folder holds one Parquet table per name (``incident_reports``,
``incident_revisions``, ``export_lines``, ``holdout_scores``).  Reading is
lazy; Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INCIDENT_REPORTS = "incident_reports"
INCIDENT_REVISIONS = "incident_revisions"
EXPORT_LINES = "export_lines"
HOLDOUT_SCORES = "holdout_scores"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of the dataset folder ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def incident_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, INCIDENT_REPORTS)


def incident_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, INCIDENT_REVISIONS)


def export_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, EXPORT_LINES)


def holdout_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, HOLDOUT_SCORES)
