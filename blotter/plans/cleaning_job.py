"""The cleaning job: profile the raw export, clean it and store the cleaned table.

The profile reports (shape, null counts and rates before and after row
removal, duplicates with the id present, distinct counts and values, the
category recode) are stored as small tables beside the cleaned table,
which is written as header CSV part files replacing any earlier output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter import presets
from blotter.operators import cleaning, profiling
from blotter.sources.csv_files import read_csv, write_csv
from blotter.sources.export_csv import EXPORT_COLUMNS
from blotter.sources.export_files import read_export_files
from blotter.workspace import stored


def cleaning_job(spark: SparkSession, raw: DataFrame, out_dir: str) -> DataFrame:
    """Write the profile and the cleaned CSV under ``out_dir``; return the cleaned table as stored."""
    complete = cleaning.analysis_columns(raw)
    counts = stored(profiling.row_counts(raw, by=["primary_type"]), "row-counts")
    profile = {
        "table_shape": profiling.table_shape(raw, counts=counts),
        "null_rates": profiling.null_rates(raw, counts=counts),
        "null_counts": profiling.null_counts(raw, counts=counts),
        "duplicate_count": profiling.duplicate_count(complete),
        "distinct_counts": profiling.distinct_counts(complete),
        "distinct_values": profiling.distinct_values(complete, {
            "primary_type": "primary_type", "arrest": "arrest", "domestic": "domestic",
            "district": "district", "year": "year",
            "primary_type_recoded": cleaning.recode_column(F.col("primary_type"))}),
        "recode_values": profiling.recode_report(counts, weight="n_raw"),
    }
    for name, df in profile.items():
        df.write.mode("overwrite").parquet(f"{out_dir}/profile/{name}")
    nulls_left = spark.read.parquet(f"{out_dir}/profile/null_counts").where(
        (F.col("stage") == "complete") & (F.col("null_count") > 0)).count()
    if nulls_left:
        raise ValueError(f"{nulls_left} columns still hold nulls after incomplete rows were removed")
    clean = cleaning.clean_incidents(raw)
    write_csv(clean, f"{out_dir}/cleaned")
    return read_csv(spark, f"{out_dir}/cleaned", clean.schema)


CLEAN_FILE_COLUMNS = ("date_text", "block", "iucr", "primary_type", "description", "location_description", "arrest", "domestic",
                      "beat", "district", "year", "updated_on", "latitude", "longitude", "location", "source_file")


def clean_export_files(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Clean a folder of export CSV files into ``out_dir``; return the cleaned table as stored.

    A record is complete if it has a value in every kept column that its
    file's header names; columns the header lacks stay null and cost no rows.
    ``profile/row_counts`` tells per file how many records there were and how
    many were complete.  ``cleaned`` holds header CSV part files and replaces
    earlier output.
    """
    complete = F.lit(True)
    for header, name, _ in EXPORT_COLUMNS:
        if name not in presets.DROPPED_COLUMNS:
            value = F.col("updated_on" if name == "updated_on_text" else name)
            complete = complete & (value.isNotNull() | ~F.array_contains("header_columns", header))
    records = stored(read_export_files(spark, folder).withColumn("is_complete", complete).drop("header_columns", *presets.DROPPED_COLUMNS),
                     "export-records")
    records.groupBy("source_file").agg(F.count(F.lit(1)).alias("n_rows"), F.count_if("is_complete").alias("n_complete")).write.mode(
        "overwrite").parquet(f"{out_dir}/profile/row_counts")
    clean = cleaning.cast_codes_to_text(cleaning.recode_values(records.where("is_complete"))).select(*CLEAN_FILE_COLUMNS)
    write_csv(clean, f"{out_dir}/cleaned")
    return read_csv(spark, f"{out_dir}/cleaned", clean.schema)
