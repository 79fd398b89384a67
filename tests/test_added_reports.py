import pytest

from blotter.operators import summaries, temporal, versions
from blotter.plans import reports

from .oracle import assert_same

CASES = [
    ("category_trend_changes", summaries.CATEGORY_TREND_CHANGES_SQL),
    ("district_period_matrix", temporal.DISTRICT_PERIOD_MATRIX_SQL),
    ("revision_lag_profile", versions.REVISION_LAG_PROFILE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
def test_matches_reference_sql(spark, sf_mid, name, sql):
    assert_same(getattr(reports, name)(spark, sf_mid), sql, sf_mid)


def test_trend_needs_the_previous_calendar_year(spark):
    df = spark.createDataFrame([("A", 2015, True), ("A", 2016, False), ("A", 2016, True), ("A", 2018, True)],
                               "primary_type string, year int, arrest boolean")
    got = {r.year: (r.n, r.prev_n, r.n_change) for r in summaries.yearly_trend_changes(df).collect()}
    assert got == {2015: (1, None, None), 2016: (2, 1, 1), 2018: (1, None, None)}
