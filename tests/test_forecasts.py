"""Weekly surges, monthly forecasts and place rates; all incidents are made up for the test."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from blotter.functions.timeparse import parse_export_date_lenient
from blotter.operators import forecasts, quantiles
from blotter.plans import reports

from .oracle import assert_same


@pytest.mark.parametrize("name,sql", [("weekly_surges", forecasts.WEEKLY_SURGES_SQL), ("place_arrest_rates", quantiles.PLACE_ARREST_RATES_SQL)])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, sf_mid, folder, name, sql):
    base = os.path.join(os.path.dirname(sf_mid), folder)
    if os.path.exists(base):
        assert_same(getattr(reports, name)(spark, base), sql, base)


def clean(spark, rows):
    return spark.createDataFrame([("1", c, f"{d:%m/%d/%Y} 01:00:00 PM") for c, d in rows] + [("1", "A", "no date")],
                                 "district string, primary_type string, date_text string")


def test_surges_count_absent_weeks_as_zero(spark):
    monday = dt.date(2020, 1, 6)
    rows = [("A", monday)] * 2 + [("A", monday + dt.timedelta(weeks=52, days=6))] * 5 + [("A", monday + dt.timedelta(weeks=105))]
    got = {r.week_start: (r.n, r.usual, r.spread, r.surge) for r in forecasts.weekly_surges(clean(spark, rows)).collect()}
    assert got[monday] == (2, None, None, None)
    n, usual, spread, surge = got[monday + dt.timedelta(weeks=52)]
    assert (n, usual) == (5, 2 / 52) and spread == pytest.approx((4 / 52 - (2 / 52) ** 2) ** 0.5) and surge == pytest.approx((5 - usual) / spread)
    assert got[monday + dt.timedelta(weeks=105)] == (1, 0.0, 0.0, None)


def test_forecast_beats_last_year_and_never_sees_the_held_out_year(spark, sf_mid):
    rows = reports.monthly_forecast(spark, sf_mid).collect()
    date = parse_export_date_lenient(F.col("date_text"))
    counted = reports.cleaned(spark, sf_mid).groupBy("primary_type", F.trunc(date, "month").alias("m")).count()
    by_month = {(r.primary_type, r.m): r["count"] for r in counted.collect()}
    held = [r for r in rows if r.is_holdout]
    assert all(r.actual == by_month.get((r.primary_type, r.month_start), 0) for r in held) and len(rows) == 2 * len(held)
    naive = sum(abs(by_month.get((r.primary_type, r.month_start.replace(year=r.month_start.year - 1)), 0) - r.actual) for r in held)
    assert sum(abs(r.forecast - r.actual) for r in held) <= naive

    past = [("A", dt.date(2018 + i // 12, i % 12 + 1, 5)) for i in range(36) for _ in range(i % 12 + 1)]
    quiet = forecasts.monthly_forecast(clean(spark, past + [("B", dt.date(2021, 12, 1))])).collect()
    busy = forecasts.monthly_forecast(clean(spark, past + [("B", dt.date(2021, 12, 1))] * 70 + [("A", dt.date(2021, 3, 1))] * 9)).collect()
    chosen = [{(r.primary_type, r.month_start): r.forecast for r in rows if r.is_holdout} for rows in (quiet, busy)]
    assert chosen[0] == chosen[1] and len(quiet) == 48
    assert chosen[0]["A", dt.date(2021, 12, 1)] == pytest.approx(12) and chosen[0]["B", dt.date(2021, 12, 1)] == 0
    assert {r.actual for r in quiet if not r.is_holdout} == {None}
