"""Incremental cleaning of a growing export, one commit per run of new source files.

Each run cleans only rows of source files that no earlier run committed,
writes them under its own run folder and then commits the list of files it
processed.  Readers join the data to the committed (run, file) pairs, so a
run that failed before its commit contributes nothing and its files are
taken again by the next run: every file is added once, all of its rows
together, and rerunning with no new files adds nothing.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators import cleaning
from blotter.plans.commits import read_records, write_record

FILE_RECORD = "run_id string, source_file string"


def committed_files(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_records(spark, f"{table_dir}/_files", FILE_RECORD)


def run_once(spark: SparkSession, raw: DataFrame, table_dir: str, file_column: str = "source_file") -> int:
    """Clean and commit the files not committed yet; returns the number of new files."""
    done = committed_files(spark, table_dir).select(F.col("source_file").alias(file_column))
    fresh = raw.join(done, file_column, "left_anti")
    run_id = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    files = fresh.select(file_column).distinct().cache()
    try:
        n_files = files.count()
        if n_files == 0:
            return 0
        cleaned = cleaning.clean_incidents(fresh.join(files, file_column, "left_semi"))
        cleaned.write.mode("overwrite").parquet(f"{table_dir}/data/run_id={run_id}")
        record = files.select(F.lit(run_id).alias("run_id"), F.col(file_column).alias("source_file"))
        write_record(record, f"{table_dir}/_files", run_id)
        return n_files
    finally:
        files.unpersist()


def committed_table(spark: SparkSession, table_dir: str, columns: list[str]) -> DataFrame:
    """The cleaned rows of committed files only."""
    commits = committed_files(spark, table_dir)
    if not commits.take(1):
        return spark.createDataFrame([], cleaning_schema(spark))
    data = spark.read.parquet(f"{table_dir}/data")
    return data.join(commits, ["run_id", "source_file"], "left_semi").select(*columns)


def cleaning_schema(spark: SparkSession) -> str:
    return ("date_text string, block string, iucr string, primary_type string, description string, "
            "location_description string, arrest boolean, domestic boolean, beat string, district string, "
            "year int, updated_on timestamp_ntz, latitude double, longitude double, location string, "
            "source_file string")
