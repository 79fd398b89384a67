"""The CSV export as real files: typed incident rows of a folder, each file read by its own header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.timeparse import parse_export_time
from blotter.sources import export_csv


def read_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the ``*.csv`` files directly in ``folder``, with its ``source_file`` and that file's ``header_columns``.

    A record is one line.  Files may differ in the order and number of their
    columns; a column that a file lacks is null in its rows.  Large files are
    read in parts, in parallel.
    """
    parts = spark.read.option("pathGlobFilter", "*.csv").option("lineSep", "\n").text(folder).select(
        F.col("_metadata.file_name").alias("file_name"), (F.col("_metadata.file_block_start") == 0).alias("is_first_part"),
        F.monotonically_increasing_id().alias("at"), "value")
    first = parts.where("is_first_part").groupBy("file_name").agg(F.min_by("value", "at").alias("line"))
    headers = export_csv.file_headers(first.withColumn("line_no", F.lit(1)))
    # Without its byte-order mark a file's first line equals the header, and is left out like any repeat of it.
    line = F.when(F.col("is_first_part") & F.startswith("value", F.lit(export_csv.BOM)), F.substring("value", 2, 1 << 30)).otherwise(F.col("value"))
    lines = parts.select("file_name", (F.col("at") + 2).alias("line_no"), line.alias("line"))
    rows = export_csv.field_texts(lines, headers).select(F.col("file_name").alias("source_file"), "header_columns", *export_csv.typed_columns())
    return rows.withColumn("updated_on", parse_export_time(F.col("updated_on_text"))).drop("updated_on_text")
