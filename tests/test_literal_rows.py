"""Literal rows for single functions; all values are made up for the test."""

from datetime import datetime

from pyspark.sql import functions as F

from blotter.functions.timeparse import parse_export_date_lenient, parse_export_time
from blotter.operators import evaluation, versions
from blotter.sources import export_csv


def test_times_with_a_line_break_behind_are_bad(spark):
    texts = ["01/02/2020 03:04:05 PM", "01/02/2020 03:04:05 PM\n", "01/02/2020 03:04:05 PM\r"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        parse_export_time(F.col("t")).alias("strict"), parse_export_date_lenient(F.col("t")).alias("lenient")).collect()
    assert [r.strict for r in rows] == [datetime(2020, 1, 2, 15, 4, 5), None, None]
    assert [r.lenient is None for r in rows] == [False, True, True]


def test_csv_fields_with_many_quotes_and_odd_numbers(spark):
    long = '"' + '""' * 20_000 + '"'
    lines = [("a.csv", 1, "ID,Description,Latitude"), ("a.csv", 2, f"7,{long},41.5"), ("a.csv", 3, '8,"a, ""b""",41.5d'),
             ("a.csv", 4, "9,,1e400"), ("a.csv", 5, "10,x,-.5e1")]
    found = export_csv.csv_scan(spark.createDataFrame(lines, "file_name string, line_no bigint, line string")).orderBy("line_no").collect()
    assert [(r.id, r.latitude) for r in found] == [(7, 41.5), (8, None), (9, None), (10, -5.0)]
    assert [r.description for r in found] == ['"' * 20_000, 'a, "b"', None, "x"]


def test_binned_auc_stands_an_outlying_score(spark):
    scores = [(1, i / 1000, int(i >= 500)) for i in range(1000)] + [(1, 1e9, 1), (2, 0.5, 1), (3, 0.5, 1), (3, 0.5, 0), (3, None, 0)]
    df = spark.createDataFrame(scores, "run_id int, score double, label int")
    found = {r.run_id: r.auc_approx for r in evaluation.roc_auc_binned(df).collect()}
    assert abs(found[1] - 1.0) <= 0.01 and found[2] is None and found[3] == 0.5


def test_revision_lag_ignores_the_session_zone(spark):
    row = (1, datetime(2021, 3, 14, 1, 45), datetime(2021, 3, 14, 3, 15))
    df = spark.createDataFrame([row], "revision_id int, updated_on timestamp_ntz, received_at timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
        assert versions.revision_lag_profile(df).first().max_lag_seconds == 5400.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
