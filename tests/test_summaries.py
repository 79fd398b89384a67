import pytest

from blotter.operators import summaries
from blotter.plans import reports

from .oracle import assert_same

CASES = [
    ("rate_by_volume", summaries.RATE_BY_VOLUME_SQL),
    ("preview_rows", summaries.PREVIEW_ROWS_SQL),
    ("rate_by_key", summaries.RATE_BY_KEY_SQL),
    ("frequency", summaries.FREQUENCY_SQL),
    ("subset_frequency", summaries.SUBSET_FREQUENCY_SQL),
    ("yearly_counts", summaries.YEARLY_COUNTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
def test_report_matches_reference_sql(spark, sf_mid, name, sql):
    assert_same(getattr(reports, name)(spark, sf_mid), sql, sf_mid)


def test_null_flag_stays_in_denominator(spark):
    df = spark.createDataFrame([("A", True), ("A", False), ("A", None)], "primary_type string, arrest boolean")
    row = summaries.rate_by_volume(df).first()
    assert row.n == 3 and abs(row.arrest_rate - 1 / 3) < 1e-12


def test_district_order_is_numeric(spark):
    df = spark.createDataFrame([("2", True), ("9", False), ("10", True)], "district string, arrest boolean")
    got = [r.district for r in summaries.rate_by_key(df).orderBy("position").collect()]
    assert got == [10, 9, 2]


def test_ties_break_by_key(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",)], "location_description string")
    got = [(r.location_description, r.position) for r in summaries.frequency(df).orderBy("position").collect()]
    assert got == [("c", 1), ("a", 2), ("b", 3)]
