"""Physical-plan checks: no Python evaluation, no shuffle where none is needed, pruned scans."""

import re

import pytest
from pyspark.sql import functions as F

from blotter.functions.timeparse import parse_export_date_lenient
from blotter.operators import near_repeats, positions
from blotter.plans import reports

LAZY = ["cleaned", "rate_by_volume", "null_counts", "distinct_values", "period_matrix",
        "dense_months", "geo_heat_grid", "year_density", "roc_auc", "csv_scan", "validated_export_rows",
        "upsert_revisions", "model_input", "assemble_features", "parse_date_lenient"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY)
def test_no_python_evaluation(spark, sf_small, name):
    plan = _plan(getattr(reports, name)(spark, sf_small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_cleaning_is_one_scan_without_shuffle(spark, sf_small):
    plan = _plan(reports.cleaned(spark, sf_small))
    assert "Exchange" not in plan and plan.count("FileScan") == 1


def test_scans_read_only_needed_columns(spark, sf_small):
    plan = _plan(reports.roc_auc(spark, sf_small))
    assert "ReadSchema: struct<run_id:bigint,id:bigint" not in plan
    plan = _plan(reports.shard_scan(spark, sf_small))
    assert "ReadSchema: struct<source_file:string>" in plan


def test_one_aggregate_serves_both_place_subsets(spark, sf_small):
    df = reports.frequent_places(spark, sf_small)
    df.collect()
    plan = _plan(df)
    assert "isFinalPlan=true" in plan
    assert plan.count("FileScan") == 1 or "ReusedExchange" in plan


def test_merged_table_is_read_as_stored(spark, sf_small):
    plan = _plan(reports.upsert_revisions(spark, sf_small))
    assert "Exchange" not in plan and plan.count("FileScan") == 1


def test_few_shared_points_do_not_move_the_whole_export(spark, sf_small):
    raw = reports.incident_reports(spark, sf_small)
    wide = raw.select("*", *[F.col("description").alias(f"more_{i}") for i in range(3)])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "4000")
    try:
        plan = _plan(positions.repair_positions(wide))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert not re.search(r"SortMergeJoin [^\n]*latitude", plan) and re.search(r"BroadcastHashJoin [^\n]*latitude", plan)


def test_busiest_places_are_dealt_once(spark):
    rows = spark.createDataFrame([("A", 0, 0, 0, 1, 5, 3, 3)], "primary_type string, bin int, cx int, cy int, id int, t int, x int, y int")
    assert _plan(near_repeats._outermost(rows, ["cx", "cy"])).count("Exchange") == 1


def test_distinct_values_of_columns_are_counted_apart(spark, sf_small):
    assert "Expand" not in _plan(reports.distinct_counts(spark, sf_small))


def test_lenient_dates_are_not_split_for_every_field(spark, sf_small):
    plan = _plan(reports.incident_reports(spark, sf_small).select(parse_export_date_lenient(F.col("date_text"))))
    assert "split(" not in plan
