"""Audits of records, positions, models and forecasts; literal incidents are made up for the test."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from blotter.functions.timeparse import LENIENT_SQL
from blotter.operators import cleaning, evaluation, positions, record_changes
from blotter.plans import evidence, reports

from .oracle import assert_same, duck

CASES = [
    ("score_cutoffs", evaluation.BEST_CUTOFFS_SQL),
    ("category_reclassifications", record_changes.CATEGORY_MOVES_SQL),
    ("arrest_delays", record_changes.ARREST_DELAYS_SQL),
    ("geocode_repair", positions.REPAIR_POSITIONS_SQL),
    ("safe_domestic_map", positions.SAFE_AREAS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, sf_mid, folder, name, sql):
    base = os.path.join(os.path.dirname(sf_mid), folder)
    if os.path.exists(base):
        assert_same(getattr(reports, name)(spark, base), sql, base)


def test_moves_skip_deleted_and_nameless_states(spark):
    at = [dt.datetime(2020, 1, day) for day in range(1, 10)]
    rows = [(1, at[0], False, "A"), (1, at[1], True, None), (1, at[2], False, None), (1, at[4], False, "B"), (1, at[5], False, "A"),
            (2, at[0], False, "A"), (2, at[1], False, "B"), (3, at[0], False, "CRIM SEXUAL ASSAULT"), (3, at[1], False, "CRIMINAL SEXUAL ASSAULT"), (4, at[3], False, "A")]
    history = spark.createDataFrame(rows, "id bigint, valid_from timestamp_ntz, is_deleted boolean, primary_type string")
    got = {tuple(r) for r in record_changes.category_moves(history).collect()}
    assert got == {("A", "B", 2, 2, 2 / 3, 2.5), ("B", "A", 1, 1, 0.5, 1.0)}


def test_positions_come_from_most_ids_of_the_block(spark):
    rows = [(1, "X", 5, 1.5, 2.0, 1), (1, "X", 5, 1.5, 2.0, 1), (2, "X", 5, 1.25, 2.0, 1), (3, "X", 5, 1.25, 2.0, None), (4, "X", 5, None, 2.0, 1),
            (5, "X", 5, 9.0, 9.0, 1), (6, "Y", 5, 9.0, 9.0, 2), (7, "X", 5, float("nan"), 1.0, 1)]
    raw = spark.createDataFrame([(*r, 0, 0, "old") for r in rows], "id int, block string, beat int, latitude double, longitude double, district int, "
                                "x_coordinate int, y_coordinate int, location string")
    got = {(r.id, r.latitude, r.location, r.position_source) for r in positions.repair_positions(raw).collect()}
    moved = {(i, 1.25, "(1.250000000, 2.000000000)", "block") for i in (4, 5, 7)}
    kept = {(1, 1.5, "(1.500000000, 2.000000000)", "own")} | {(i, 1.25, "(1.250000000, 2.000000000)", "own") for i in (2, 3)}
    assert got == moved | kept | {(6, None, None, None)}


def test_hot_cells_do_better_than_last_years_counts(spark, sf_mid):
    rows = reports.next_month_hot_cells(spark, sf_mid).collect()
    months = {r.month_start for r in rows}
    assert len(months) == 13 and len(rows) == 1300 and {r.actual for r in rows if r.month_start == max(months)} == {None}
    naive = duck(f"""
    WITH g AS (SELECT *, {LENIENT_SQL.format(t='date_text')} AS d FROM ({cleaning.CLEAN_INCIDENTS_SQL}) WHERE {LENIENT_SQL.format(t='date_text')} IS NOT NULL),
    s AS (SELECT latitude, longitude FROM g GROUP BY 1, 2 HAVING count(DISTINCT district) > 1),
    q AS (SELECT floor(latitude / 0.005) AS a, floor(longitude / 0.005) AS b, year(d) * 12 + month(d) AS m, count(*) AS n
          FROM g ANTI JOIN s USING (latitude, longitude) GROUP BY 1, 2, 3),
    t AS (SELECT DISTINCT m AS t FROM q WHERE m > (SELECT max(m) FROM q) - 12),
    e AS (SELECT t, a, b, sum(n) AS e FROM q JOIN t ON m BETWEEN t - 12 AND t - 1 GROUP BY 1, 2, 3
          QUALIFY row_number() OVER (PARTITION BY t ORDER BY e DESC, a, b) <= 100)
    SELECT sum(q.n) FROM e JOIN q ON q.a = e.a AND q.b = e.b AND q.m = e.t""", sf_mid)[1][0][0]
    assert sum(r.actual or 0 for r in rows) >= 0.95 * naive


def test_each_year_is_judged_by_a_model_of_the_years_before(spark, sf_small):
    raw = reports.incident_reports(spark, sf_small).where("year <= 2017")
    rows = sorted(evidence.year_backtest(raw).collect())
    known = raw.where("domestic IS NOT NULL")
    assert [(r.year, r.n_train, r.n_test) for r in rows] == [
        (y, known.where(F.col("year") < y).count(), known.where(F.col("year") == y).count()) for y in (2016, 2017)]
    assert all(r.auc > 0.7 and abs(r.n_expected - r.n_domestic) < 0.3 * r.n_test for r in rows)
    assert sorted(evidence.year_backtest(raw.where("year < 2017")).collect()) == rows[:1]
