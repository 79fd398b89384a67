"""Profiling of the raw export: shape, nulls, duplicates and distinct values.

Most profiles are a single aggregate over one scan: per-column measures are
computed side by side and then unpivoted into a long table, so the work does
not grow with the number of actions the way one query per column would.  Exact
distinct counts hold every value, so they take columns of many values one at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegralType, StringType

from blotter import presets
from blotter.functions.counts import n_rows
from blotter.operators import cleaning, ranking
from blotter.workspace import stored

# A task can hold so many values of every column at once.
FEW_VALUES = 1_000


def _q(name: str):
    return F.col(f"`{name}`")


def row_counts(raw: DataFrame, dropped: Iterable[str] = presets.DROPPED_COLUMNS, by: Sequence[str] = ()) -> DataFrame:
    """Rows, complete rows and, per kept column, nulls among both; for each value of ``by``, if named.

    ``table_shape``, ``null_counts`` and ``null_rates`` report these counts.
    Stored once, they serve all three with a single scan.
    """
    kept = cleaning.drop_columns(raw, dropped)
    complete = cleaning.complete_condition(kept)
    nulls = {f"{stage}_{i}": F.count_if(_q(c).isNull() & among) for i, c in enumerate(kept.columns)
             for stage, among in (("raw", F.lit(True)), ("complete", complete))}
    return raw.groupBy(*by).agg(F.count(F.lit(1)).alias("n_raw"), F.count_if(complete).alias("n_complete"),
                                *[n.alias(name) for name, n in nulls.items()])


def _totals(raw: DataFrame, dropped: Iterable[str], counts: DataFrame | None) -> DataFrame:
    """One row of ``row_counts`` for the whole table, added up from ``counts`` if given."""
    whole = row_counts(raw, dropped)
    return whole if counts is None else counts.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in whole.columns])


def table_shape(raw: DataFrame, dropped: Iterable[str] = presets.DROPPED_COLUMNS, counts: DataFrame | None = None) -> DataFrame:
    """Rows and columns of the raw table and of its complete kept rows."""
    kept = cleaning.drop_columns(raw, dropped)
    return _totals(raw, dropped, counts).select(F.inline(F.array(*[
        F.struct(F.lit(stage).alias("stage"), F.col(f"n_{stage}").alias("n_rows"), F.lit(len(df.columns)).alias("n_columns"))
        for stage, df in (("raw", raw), ("complete", kept))])))


def null_counts(raw: DataFrame, dropped: Iterable[str] = presets.DROPPED_COLUMNS, counts: DataFrame | None = None) -> DataFrame:
    """SQL nulls per kept column, over all rows and over the complete rows."""
    cols = cleaning.drop_columns(raw, dropped).columns
    return _totals(raw, dropped, counts).select(F.inline(F.array(*[
        F.struct(F.lit(stage).alias("stage"), F.lit(c).alias("column_name"), F.col(f"{stage}_{i}").alias("null_count"))
        for i, c in enumerate(cols) for stage in ("raw", "complete")])))


def null_rates(raw: DataFrame, dropped: Iterable[str] = presets.DROPPED_COLUMNS, counts: DataFrame | None = None) -> DataFrame:
    """Missing count and percentage of all rows per kept column.

    The percentage is rounded to 2 decimals, halves away from zero, using
    integer arithmetic so the rounding is exact.  With no rows it is null.
    """
    cols = cleaning.drop_columns(raw, dropped).columns
    long = _totals(raw, dropped, counts).select(F.col("n_raw").alias("_total"), F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"raw_{i}").alias("missing_count"))
        for i, c in enumerate(cols)])))
    hundredths = F.floor((F.col("missing_count") * 20000 + F.col("_total")) / (F.col("_total") * 2))
    rate = F.when(F.col("_total") > 0, hundredths.cast("double") / 100)
    return long.select("column_name", "missing_count", rate.alias("missing_rate_pct"))


def duplicate_count(complete: DataFrame) -> DataFrame:
    """Rows, distinct rows and their difference over all columns."""
    groups = complete.groupBy(*[_q(c) for c in complete.columns]).agg(F.count(F.lit(1)).alias("_n"))
    out = groups.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_rows"),
                     F.count(F.lit(1)).alias("n_distinct"))
    return out.select("n_rows", "n_distinct",
                      (F.col("n_rows") - F.col("n_distinct")).alias("duplicate_rows"))


def distinct_rows(complete: DataFrame) -> DataFrame:
    """Each distinct row once."""
    return complete.dropDuplicates()


def distinct_counts(df: DataFrame) -> DataFrame:
    """Exact distinct values per column; a null counts as one value.

    The rows are stored by column first, while the number of values of each is
    estimated.  Columns of few values are then collected in one scan.  Every
    other column is read and counted alone, so no task has to hold the values of
    several such columns at once.
    """
    estimates = Observation()
    rows = stored(df.observe(estimates, *[F.approx_count_distinct(_q(c)).alias(c) for c in df.columns]), "profiled-rows")
    # Sets tell apart some floating-point values that count as one.
    few = [f.name for f in df.schema.fields if estimates.get[f.name] <= FEW_VALUES
           and (isinstance(f.dataType, (IntegralType, BooleanType)) or f.dataType == StringType())]

    def counted(columns: list[str], n_values: Callable[[Column], Column]) -> DataFrame:
        wide = rows.agg(*[(n_values(_q(c)) + F.coalesce(F.max(_q(c).isNull().cast("int")), F.lit(0))).cast("bigint").alias(c) for c in columns])
        return wide.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), _q(c).alias("n_distinct")) for c in columns])))

    counts = [counted([c], F.count_distinct) for c in df.columns if c not in few]
    if few:
        counts.append(counted(few, lambda c: F.size(F.collect_set(c))))
    return reduce(DataFrame.unionByName, counts)


def approx_distinct_counts(df: DataFrame, rsd: float = 0.03) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null values per column.

    Each column keeps a fixed-size sketch, so memory and shuffle do not grow
    with the number of distinct values.
    """
    cols = df.columns
    wide = df.agg(*[F.approx_count_distinct(_q(c), rsd).alias(f"d{i}") for i, c in enumerate(cols)])
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"d{i}").cast("bigint").alias("n_distinct_approx"))
        for i, c in enumerate(cols)])))


def distinct_values(df: DataFrame, columns: Mapping[str, object]) -> DataFrame:
    """Sorted distinct values of several columns as ``(column_name, position, value)``.

    ``columns`` maps an output name to a column expression.  Values are
    ranked on their native type (false before true, integers numerically,
    text by code point) and then rendered as text.  All columns share one
    scan and one aggregate; only the distinct values reach the ranking,
    which runs over range partitions so a column with many values is not
    sorted in one task.
    """
    entries = []
    for name, expr in columns.items():
        col = _q(expr) if isinstance(expr, str) else expr
        dtype = df.select(col.alias("_v")).schema["_v"].dataType
        if isinstance(dtype, (IntegralType, BooleanType)):
            num, text = col.cast("bigint"), F.lit(None).cast("string")
        elif isinstance(dtype, StringType):
            num, text = F.lit(None).cast("bigint"), col
        else:
            num, text = F.lit(None).cast("bigint"), col.cast("string")
        entries.append(F.struct(F.lit(name).alias("column_name"), num.alias("num_key"),
                                text.alias("text_key"), col.cast("string").alias("value")))
    pairs = df.select(F.inline(F.array(*entries))).distinct()
    ranked = ranking.row_number_within(pairs, ["column_name"], [F.col("num_key").asc_nulls_first(),
                                                                F.col("text_key").asc_nulls_first()], "position")
    return ranked.select("column_name", "position", "value")


def recode_report(raw: DataFrame, column: str = "primary_type",
                  mapping: Mapping[str, str] = presets.CATEGORY_RECODE, weight: str | None = None) -> DataFrame:
    """Each distinct non-null spelling, what the recode makes of it, and its rows."""
    counts = raw.where(_q(column).isNotNull()).groupBy(_q(column).alias("raw_type")).agg(n_rows(weight).alias("n_rows"))
    return counts.select("raw_type", cleaning.recode_column(F.col("raw_type"), mapping).alias("recoded_type"),
                         "n_rows")


_KEPT = ["id", "date_text", "block", "iucr", "primary_type", "description", "location_description",
         "arrest", "domestic", "beat", "district", "year", "updated_on", "latitude", "longitude",
         "location", "source_file"]

TABLE_SHAPE_SQL = f"""
SELECT 'raw' AS stage, count(*) AS n_rows, 23 AS n_columns FROM incident_reports
UNION ALL
SELECT 'complete', count(*), 17 FROM ({cleaning.COMPLETE_ROWS_SQL})
"""

NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT 'raw' AS stage, '{c}' AS column_name, CAST(count_if({c} IS NULL) AS BIGINT) AS null_count "
    f"FROM incident_reports UNION ALL SELECT 'complete', '{c}', CAST(count_if({c} IS NULL) AS BIGINT) "
    f"FROM ({cleaning.COMPLETE_ROWS_SQL})"
    for c in _KEPT)

NULL_RATES_SQL = "WITH t AS (SELECT count(*) AS total FROM incident_reports) " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count_if({c} IS NULL) AS BIGINT) AS missing_count, "
    f"CASE WHEN max(t.total) > 0 THEN CAST(floor((count_if({c} IS NULL) * 20000 + max(t.total)) "
    f"/ (max(t.total) * 2)) AS DOUBLE) / 100 END AS missing_rate_pct "
    f"FROM incident_reports, t"
    for c in _KEPT)

DUPLICATE_COUNT_SQL = f"""
WITH c AS ({cleaning.COMPLETE_ROWS_SQL})
SELECT count(*) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM c)) AS n_distinct,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM c)) AS duplicate_rows
FROM c
"""

DISTINCT_ROWS_SQL = f"SELECT DISTINCT * FROM ({cleaning.COMPLETE_ROWS_SQL})"

DISTINCT_COUNTS_SQL = f"WITH c AS ({cleaning.COMPLETE_ROWS_SQL}) " + " UNION ALL ".join(
    f"SELECT '{col}' AS column_name, count(DISTINCT {col}) + max(CASE WHEN {col} IS NULL THEN 1 ELSE 0 END) "
    f"AS n_distinct FROM c" for col in _KEPT)

DISTINCT_VALUES_SQL = f"""
WITH c AS ({cleaning.COMPLETE_ROWS_SQL}),
v AS (
  SELECT DISTINCT 'primary_type' AS column_name, NULL::BIGINT AS num_key, primary_type AS text_key, primary_type AS value FROM c
  UNION ALL SELECT DISTINCT 'arrest', CAST(arrest AS BIGINT), NULL, CASE WHEN arrest THEN 'true' ELSE 'false' END FROM c
  UNION ALL SELECT DISTINCT 'domestic', CAST(domestic AS BIGINT), NULL, CASE WHEN domestic THEN 'true' ELSE 'false' END FROM c
  UNION ALL SELECT DISTINCT 'district', district, NULL, CAST(district AS VARCHAR) FROM c
  UNION ALL SELECT DISTINCT 'year', year, NULL, CAST(year AS VARCHAR) FROM c
  UNION ALL SELECT DISTINCT 'primary_type_recoded', NULL,
     CASE primary_type WHEN 'NON-CRIMINAL (SUBJECT SPECIFIED)' THEN 'NON-CRIMINAL'
       WHEN 'NON - CRIMINAL' THEN 'NON-CRIMINAL' WHEN 'CRIM SEXUAL ASSAULT' THEN 'CRIMINAL SEXUAL ASSAULT'
       ELSE primary_type END,
     CASE primary_type WHEN 'NON-CRIMINAL (SUBJECT SPECIFIED)' THEN 'NON-CRIMINAL'
       WHEN 'NON - CRIMINAL' THEN 'NON-CRIMINAL' WHEN 'CRIM SEXUAL ASSAULT' THEN 'CRIMINAL SEXUAL ASSAULT'
       ELSE primary_type END FROM c)
SELECT column_name,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY num_key NULLS FIRST, text_key NULLS FIRST) AS INTEGER) AS position,
       value
FROM v
"""

RECODE_VALUES_SQL = """
SELECT primary_type AS raw_type,
       CASE primary_type WHEN 'NON-CRIMINAL (SUBJECT SPECIFIED)' THEN 'NON-CRIMINAL'
         WHEN 'NON - CRIMINAL' THEN 'NON-CRIMINAL' WHEN 'CRIM SEXUAL ASSAULT' THEN 'CRIMINAL SEXUAL ASSAULT'
         ELSE primary_type END AS recoded_type,
       count(*) AS n_rows
FROM incident_reports WHERE primary_type IS NOT NULL GROUP BY primary_type
"""
