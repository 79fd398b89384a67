
import pytest

from blotter.operators import cleaning, profiling
from blotter.plans import reports

from .oracle import assert_same

CASES = [
    ("table_shape", profiling.TABLE_SHAPE_SQL),
    ("null_counts", profiling.NULL_COUNTS_SQL),
    ("null_rates", profiling.NULL_RATES_SQL),
    ("duplicate_count", profiling.DUPLICATE_COUNT_SQL),
    ("distinct_rows", profiling.DISTINCT_ROWS_SQL),
    ("distinct_counts", profiling.DISTINCT_COUNTS_SQL),
    ("distinct_values", profiling.DISTINCT_VALUES_SQL),
    ("recode_values", profiling.RECODE_VALUES_SQL),
    ("clean_incidents", cleaning.CLEAN_INCIDENTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
def test_profile_matches_reference_sql(spark, sf_mid, name, sql):
    assert_same(getattr(reports, name)(spark, sf_mid), sql, sf_mid)


def test_approx_distinct_within_bounds(spark, sf_mid):
    got = {r.column_name: r.n_distinct_approx for r in reports.approx_distinct_counts(spark, sf_mid).collect()}
    exact = {r.column_name: r.n_distinct for r in reports.distinct_counts(spark, sf_mid).collect()}
    assert set(got) == set(exact)
    for name, n in exact.items():
        if n <= 10:
            assert got[name] == n, name
        else:
            assert abs(got[name] - n) <= 0.15 * n, name


def test_nan_is_not_null_but_is_incomplete(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,)], "latitude double")
    nulls = {(r.stage, r.column_name): r.null_count for r in profiling.null_counts(df, ()).collect()}
    assert nulls[("raw", "latitude")] == 1 and nulls[("complete", "latitude")] == 0
    assert cleaning.complete_rows(df).count() == 1
    assert profiling.distinct_counts(df).first().n_distinct == 3


def test_empty_table_gives_zero_counts_and_null_rate(spark):
    df = spark.createDataFrame([], "id bigint, primary_type string")
    rates = profiling.null_rates(df, ()).collect()
    assert all(r.missing_count == 0 and r.missing_rate_pct is None for r in rates)
    shape = {r.stage: r.n_rows for r in profiling.table_shape(df, ()).collect()}
    assert shape == {"raw": 0, "complete": 0}


def test_columns_of_few_values_are_counted_in_one_scan(spark):
    rows = [(None if i % 7 == 0 else i % 5, "" if i % 2 else None, i % 3 == 0, "x", i, (0.0, -0.0, float("nan"), None)[i % 4]) for i in range(3000)]
    df = spark.createDataFrame(rows, "a int, b string, c boolean, d string, id bigint, x double")
    counts = profiling.distinct_counts(df)
    assert counts._jdf.queryExecution().executedPlan().toString().count("FileScan") == 3
    assert {r.column_name: r.n_distinct for r in counts.collect()} == {"a": 6, "b": 2, "c": 2, "d": 1, "id": 3000, "x": 3}
    assert {r.n_distinct for r in profiling.distinct_counts(df.limit(0)).collect()} == {0}


def test_counts_by_category_add_up_to_those_of_the_table(spark):
    schema = "id bigint, primary_type string, latitude double"
    df = spark.createDataFrame([(1, "A", 1.0), (1, "A", 1.0), (2, None, None), (None, "B", float("nan")), (None, None, 2.0)], schema)
    for raw in (df, df.limit(0)):
        counts = profiling.row_counts(raw, (), by=["primary_type"])
        for report in (profiling.table_shape, profiling.null_counts, profiling.null_rates):
            assert report(raw, (), counts=counts).collect() == report(raw, ()).collect()
        assert sorted(profiling.recode_report(counts, weight="n_raw").collect()) == sorted(profiling.recode_report(raw).collect())


def test_rate_rounds_halves_away_from_zero(spark):
    # 1 null in 8 rows is 12.5 %, 1 in 400 is 0.25 %, 1 in 800 is exactly 0.125 %
    rows = [(None,)] + [("x",)] * 799
    df = spark.createDataFrame(rows, "v string")
    assert profiling.null_rates(df, ()).first().missing_rate_pct == 0.13


def test_duplicates_need_every_column_equal(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "a")], "id bigint, v string")
    r = profiling.duplicate_count(df).first()
    assert (r.n_rows, r.n_distinct, r.duplicate_rows) == (3, 2, 1)
    assert cleaning.clean_incidents(df.withColumn("primary_type", df.v), dropped=()).count() == 3


def test_recode_is_idempotent(spark):
    df = spark.createDataFrame([("NON - CRIMINAL",), ("CRIM SEXUAL ASSAULT",), ("non - criminal",)], "primary_type string")
    once = cleaning.recode_values(df)
    twice = cleaning.recode_values(once)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert sorted(r.primary_type for r in once.collect()) == ["CRIMINAL SEXUAL ASSAULT", "NON-CRIMINAL", "non - criminal"]
