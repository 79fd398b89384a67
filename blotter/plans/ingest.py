"""Strict ingest of the legacy CSV export: typed valid rows and a quarantine.

Lines are validated in one pass and written once, split by outcome, so the
valid table and the quarantine together hold every data line exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.sources import export_csv


def validated_export_ingest(spark: SparkSession, lines: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write valid rows and quarantined lines under ``out_dir``; return both tables as stored."""
    validated = export_csv.validate_lines(lines).withColumn(
        "outcome", F.when(F.col("reason").isNull(), "valid").otherwise("quarantined"))
    validated.write.mode("overwrite").partitionBy("outcome").parquet(f"{out_dir}/validated")
    stored = spark.read.parquet(f"{out_dir}/validated")
    valid = stored.where(F.col("outcome") == "valid").select(*export_csv.VALID_COLUMNS)
    quarantine = stored.where(F.col("outcome") == "quarantined").select("file_name", "line_no", "line", "reason")
    return valid, quarantine
