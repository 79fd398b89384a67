import pytest
from pyspark.sql import functions as F

from blotter.functions.periods import day_period
from blotter.functions.timeparse import parse_export_date_lenient, parse_export_time
from blotter.operators import temporal
from blotter.plans import reports

from .oracle import assert_same

CASES = [
    ("parse_timestamp", temporal.PARSE_TIMESTAMP_SQL),
    ("parse_date_lenient", temporal.PARSE_DATE_LENIENT_SQL),
    ("calendar_features", temporal.CALENDAR_FEATURES_SQL),
    ("day_period", temporal.DAY_PERIOD_SQL),
    ("monthly_counts", temporal.MONTHLY_COUNTS_SQL),
    ("dense_months", temporal.DENSE_MONTHS_SQL),
    ("month_profile", temporal.MONTH_PROFILE_SQL),
    ("period_counts", temporal.PERIOD_COUNTS_SQL),
    ("period_matrix", temporal.PERIOD_MATRIX_SQL),
    ("period_shares", temporal.PERIOD_SHARES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
def test_time_report_matches_reference_sql(spark, sf_mid, name, sql):
    assert_same(getattr(reports, name)(spark, sf_mid), sql, sf_mid)


def test_parse_cases(spark):
    # made-up occurrence texts for the test, malformed ones on purpose
    rows = [
        ("01/02/2020 12:00:00 AM", "2020-01-02 00:00:00", "2020-01-02"),
        ("01/02/2020 12:00:00 PM", "2020-01-02 12:00:00", "2020-01-02"),
        ("1/2/2020 3:04:05 PM", None, "2020-01-02"),
        ("02/30/2020 01:00:00 AM", None, None),
        ("01/02/2020 13:00:00 PM", None, None),
        ("01/02/2020 00:10:00 AM", None, None),
        (" 07/19/2016 04:40:00 PM", None, None),
        ("", None, None),
        ("2015-04-26 15:00:00", None, None),
        ("1/2/2020  3:04:05   pm", None, "2020-01-02"),
    ]
    df = spark.createDataFrame([(r[0],) for r in rows], "t string")
    got = df.select("t", parse_export_time(F.col("t")).cast("string").alias("ts"),
                    parse_export_date_lenient(F.col("t")).cast("string").alias("d")).collect()
    assert sorted(tuple(r) for r in got) == sorted(rows)


def test_daylight_saving_gap_is_kept(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        df = spark.createDataFrame([("03/08/2020 02:30:00 AM",)], "t string")
        assert df.select(F.hour(parse_export_time(F.col("t")))).first()[0] == 2
    finally:
        spark.conf.unset("spark.sql.session.timeZone")


def test_period_bins(spark):
    # hours 20-23, 0 and null all take the evening label
    df = spark.createDataFrame([(h,) for h in range(24)] + [(None,)], "hour int")
    sizes = {r.p: r.n for r in df.groupBy(day_period(F.col("hour")).alias("p")).agg(F.count("*").alias("n")).collect()}
    assert sizes == {"Wee Hours(0-5)": 5, "Morning(6-8)": 3, "Forenoon(9-11)": 3, "Noon(12-13)": 2,
                     "Afternoon(14-16)": 3, "Nightfull(17-19)": 3, "Evening(20-24)": 6}


def test_single_period_category(spark):
    df = spark.createDataFrame([("A", "01/02/2020 07:00:00 AM", True)],
                               "primary_type string, date_text string, domestic boolean")
    shares = temporal.period_shares(temporal.period_matrix(df)).first().asDict()
    assert shares.pop("primary_type") == "A"
    assert sorted(shares.values()) == [0, 0, 0, 0, 0, 0, 1.0] and shares["morning"] == 1.0


def test_dense_months_keeps_unparsed_categories(spark):
    df = spark.createDataFrame([("A", "bad"), ("B", "03/01/2020 01:00:00 AM")], "primary_type string, date_text string")
    rows = temporal.dense_months(df).collect()
    assert len(rows) == 24
    assert sum(r.n for r in rows if r.primary_type == "A") == 0
    prof = {r.primary_type: r.counts for r in temporal.month_profile(df).collect()}
    assert prof["B"] == [0, 0, 1] + [0] * 9


def test_hour_start_and_instants_stay_wall_clock(spark):
    from blotter.functions.instants import hour_start, instant_wall_clock, wall_clock_instant
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        t = F.col("t").cast("timestamp_ntz")
        df = spark.createDataFrame([("2020-03-08 02:30:15.25",), ("2020-11-01 01:30:00",)], "t string").select(
            "t", hour_start(t).alias("h"), instant_wall_clock(wall_clock_instant(t)).alias("back"),
            F.unix_micros(wall_clock_instant(t)).alias("us"))
        assert df.schema["h"].dataType.simpleString() == "timestamp_ntz"
        rows = {r.t: r for r in df.collect()}
        assert str(rows["2020-03-08 02:30:15.25"].h) == "2020-03-08 02:00:00"
        assert str(rows["2020-03-08 02:30:15.25"].back) == "2020-03-08 02:30:15.250000"
        assert rows["2020-03-08 02:30:15.25"].us == 1583634615250000
        assert str(rows["2020-11-01 01:30:00"].back) == "2020-11-01 01:30:00"
    finally:
        spark.conf.unset("spark.sql.session.timeZone")


@pytest.mark.parametrize("name", ["calendar_features", "period_counts", "monthly_counts", "model_input"])
def test_results_do_not_depend_on_session_zone(spark, sf_small, name):
    def run(zone):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            return sorted(map(repr, getattr(reports, name)(spark, sf_small).collect()))
        finally:
            spark.conf.unset("spark.sql.session.timeZone")
    assert run("UTC") == run("America/Chicago")
