"""Time profiles: parsed occurrence times, months and parts of the day.

Month grids and the period matrix are built with conditional counts inside a
single aggregate per category (one shuffle, no join against a generated
grid), so every category gets all of its cells even when some are empty.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter import presets
from blotter.functions.counts import n_rows, n_rows_where
from blotter.functions.periods import day_period, day_period_sql
from blotter.functions.timeparse import (
    LENIENT_SQL,
    STRICT_SQL,
    calendar_columns,
    parse_export_date_lenient,
    parse_export_time,
)
from blotter.operators.cleaning import CLEAN_INCIDENTS_SQL
from blotter.operators.summaries import filter_flag


def distinct_texts(raw: DataFrame, column: str = "date_text") -> DataFrame:
    """Each distinct non-null text of ``column`` once."""
    return raw.where(F.col(column).isNotNull()).select(column).distinct()


def parse_timestamp(texts: DataFrame, column: str = "date_text") -> DataFrame:
    return texts.select(column, parse_export_time(F.col(column)).alias("occurred_at"))


def parse_date_lenient(texts: DataFrame, column: str = "date_text") -> DataFrame:
    return texts.select(column, parse_export_date_lenient(F.col(column)).alias("occurred_on"))


def calendar_features(texts: DataFrame, column: str = "date_text") -> DataFrame:
    ts = parse_export_time(F.col(column))
    parsed = texts.select(column, ts.alias("_ts")).where(F.col("_ts").isNotNull())
    return parsed.select(column, *[c.alias(n) for n, c in calendar_columns(F.col("_ts")).items()])


def day_periods(texts: DataFrame, column: str = "date_text") -> DataFrame:
    hour = F.hour(parse_export_time(F.col(column)))
    return texts.select(column, hour.alias("hour")).withColumn("period", day_period(F.col("hour")))


def monthly_counts(clean: DataFrame, key: str = "primary_type", text: str = "date_text",
                   weight: str | None = None) -> DataFrame:
    """Rows per key and month of the leniently parsed date; unparsed dates group under null."""
    month = F.month(parse_export_date_lenient(F.col(text)))
    return clean.groupBy(F.col(key), month.alias("month")).agg(n_rows(weight).alias("n"))


def _month_cells(clean: DataFrame, key: str, text: str, weight: str | None) -> DataFrame:
    month = F.month(parse_export_date_lenient(F.col(text)))
    return clean.withColumn("_m", month).groupBy(key).agg(
        *[n_rows_where(F.col("_m") == m, weight).alias(f"m{m}") for m in range(1, 13)])


def dense_months(clean: DataFrame, key: str = "primary_type", text: str = "date_text",
                 weight: str | None = None) -> DataFrame:
    """Exactly twelve months per key with zero where empty; unparsed dates are discarded."""
    cells = _month_cells(clean, key, text, weight)
    return cells.select(key, F.inline(F.array(*[
        F.struct(F.lit(m).alias("month"), F.col(f"m{m}").alias("n")) for m in range(1, 13)])))


def month_profile(clean: DataFrame, key: str = "primary_type", text: str = "date_text",
                  weight: str | None = None) -> DataFrame:
    """One January-to-December array of counts per key."""
    cells = _month_cells(clean, key, text, weight)
    return cells.select(key, F.array(*[F.col(f"m{m}") for m in range(1, 13)]).alias("counts"))


def _period(text: str):
    return day_period(F.hour(parse_export_time(F.col(text))))


def period_counts(clean: DataFrame, key: str = "primary_type", text: str = "date_text",
                  flag: str = "domestic", weight: str | None = None) -> DataFrame:
    """Flagged rows per part of day and key."""
    return (filter_flag(clean, flag).groupBy(_period(text).alias("period"), F.col(key))
            .agg(n_rows(weight).alias("n")))


def period_matrix(clean: DataFrame, key: str = "primary_type", text: str = "date_text",
                  flag: str | None = "domestic",
                  columns: Sequence[tuple[str, str]] = presets.PERIOD_COLUMNS,
                  weight: str | None = None) -> DataFrame:
    """Key by part-of-day counts of flagged rows (all rows when ``flag`` is None), zeros kept."""
    rows = clean if flag is None else filter_flag(clean, flag)
    return rows.withColumn("_p", _period(text)).groupBy(key).agg(
        *[n_rows_where(F.col("_p") == label, weight).alias(name) for name, label in columns])


def area_period_matrix(clean: DataFrame, key: str = "district", key_type: str = "int",
                       columns: Sequence[tuple[str, str]] = presets.PERIOD_COLUMNS) -> DataFrame:
    """Area by part-of-day counts of all rows, with each row's shares beside the counts."""
    keyed = clean.withColumn(key, F.col(key).cast(key_type))
    matrix = period_matrix(keyed, key, flag=None, columns=columns)
    shares = period_shares(matrix, key, columns)
    return matrix.join(shares.select(key, *[F.col(n).alias(f"{n}_share") for n, _ in columns]), key)


def period_shares(matrix: DataFrame, key: str = "primary_type",
                  columns: Sequence[tuple[str, str]] = presets.PERIOD_COLUMNS) -> DataFrame:
    """Each matrix cell divided by its row total."""
    total = sum((F.col(name) for name, _ in columns), F.lit(0))
    return matrix.select(key, *[(F.col(name) / total).alias(name) for name, _ in columns])


_STRICT = STRICT_SQL.format(t="date_text")
_LENIENT = LENIENT_SQL.format(t="date_text")
_TEXTS = "SELECT DISTINCT date_text FROM incident_reports WHERE date_text IS NOT NULL"

PARSE_TIMESTAMP_SQL = f"SELECT date_text, {_STRICT} AS occurred_at FROM ({_TEXTS})"

PARSE_DATE_LENIENT_SQL = f"SELECT date_text, {_LENIENT} AS occurred_on FROM ({_TEXTS})"

CALENDAR_FEATURES_SQL = f"""
SELECT date_text, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
       CAST(dayofweek(ts) + 1 AS INTEGER) AS day_of_week, CAST(hour(ts) AS INTEGER) AS hour
FROM (SELECT date_text, {_STRICT} AS ts FROM ({_TEXTS})) WHERE ts IS NOT NULL
"""

DAY_PERIOD_SQL = f"""
SELECT date_text, hour, {day_period_sql('hour')} AS period
FROM (SELECT date_text, CAST(hour({_STRICT}) AS INTEGER) AS hour FROM ({_TEXTS}))
"""

MONTHLY_COUNTS_SQL = f"""
WITH clean AS ({CLEAN_INCIDENTS_SQL})
SELECT primary_type, CAST(month({_LENIENT}) AS INTEGER) AS month, count(*) AS n
FROM clean GROUP BY 1, 2
"""

DENSE_MONTHS_SQL = f"""
WITH clean AS ({CLEAN_INCIDENTS_SQL}),
m AS (SELECT primary_type, CAST(month({_LENIENT}) AS INTEGER) AS month FROM clean),
cats AS (SELECT DISTINCT primary_type FROM clean),
grid AS (SELECT primary_type, CAST(g.month AS INTEGER) AS month FROM cats, range(1, 13) g(month)),
counts AS (SELECT primary_type, month, count(*) AS n FROM m WHERE month IS NOT NULL GROUP BY 1, 2)
SELECT grid.primary_type, grid.month, coalesce(counts.n, 0) AS n
FROM grid LEFT JOIN counts USING (primary_type, month)
"""

MONTH_PROFILE_SQL = f"""
SELECT primary_type, list(n ORDER BY month) AS counts FROM ({DENSE_MONTHS_SQL}) GROUP BY primary_type
"""

_PERIOD = day_period_sql(f"hour({_STRICT})")

PERIOD_COUNTS_SQL = f"""
WITH clean AS ({CLEAN_INCIDENTS_SQL})
SELECT {_PERIOD} AS period, primary_type, count(*) AS n FROM clean WHERE domestic GROUP BY 1, 2
"""

PERIOD_MATRIX_SQL = f"""
WITH clean AS ({CLEAN_INCIDENTS_SQL}),
p AS (SELECT primary_type, {_PERIOD} AS period FROM clean WHERE domestic)
SELECT primary_type,
  {", ".join(f"CAST(count_if(period = '{label}') AS BIGINT) AS {name}" for name, label in presets.PERIOD_COLUMNS)}
FROM p GROUP BY primary_type
"""

PERIOD_SHARES_SQL = f"""
SELECT primary_type,
  {", ".join(f"{name} / ({' + '.join(n for n, _ in presets.PERIOD_COLUMNS)}) AS {name}" for name, _ in presets.PERIOD_COLUMNS)}
FROM ({PERIOD_MATRIX_SQL})
"""

DISTRICT_PERIOD_MATRIX_SQL = f"""
WITH clean AS ({CLEAN_INCIDENTS_SQL}),
p AS (SELECT CAST(district AS INTEGER) AS district, {_PERIOD} AS period FROM clean),
m AS (SELECT district,
  {", ".join(f"CAST(count_if(period = '{label}') AS BIGINT) AS {name}" for name, label in presets.PERIOD_COLUMNS)}
  FROM p GROUP BY district)
SELECT district, {", ".join(name for name, _ in presets.PERIOD_COLUMNS)},
  {", ".join(f"{name} / ({' + '.join(n for n, _ in presets.PERIOD_COLUMNS)}) AS {name}_share" for name, _ in presets.PERIOD_COLUMNS)}
FROM m
"""
