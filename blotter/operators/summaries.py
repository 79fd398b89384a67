"""Grouped reports of the cleaned table: counts, arrest shares, rankings.

Each report is one hash aggregate (partial aggregation on the map side
absorbs skewed categories), followed by a ranking window over the small
aggregated result only.  Where a report takes a ``weight``, it also works on
counted rows: the named column holds how many rows each one stands for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.counts import n_rows, n_rows_where
from blotter.operators import ranking
from blotter.operators.cleaning import CLEAN_INCIDENTS_SQL


def _q(name: str):
    return F.col(f"`{name}`")


def with_position(df: DataFrame, *order) -> DataFrame:
    """Add a 1-based ``position`` by the given sort expressions.

    Meant for aggregated reports (one row per group), so the single ordered
    partition it needs stays small.
    """
    return df.withColumn("position", F.row_number().over(Window.orderBy(*order)))


def rate_by_volume(clean: DataFrame, key: str = "primary_type", flag: str = "arrest",
                   weight: str | None = None) -> DataFrame:
    """Per ``key``: row count ``n`` and share of rows with ``flag`` true.

    Null flags stay in the denominator.  Ranked by ``n`` descending, ties by
    key ascending.
    """
    agg = clean.groupBy(_q(key)).agg(
        n_rows(weight).alias("n"),
        n_rows_where(_q(flag), weight).alias("_hits"),
    )
    agg = agg.select(_q(key), "n", (F.col("_hits") / F.col("n")).alias(f"{flag}_rate"))
    return with_position(agg, F.col("n").desc(), _q(key).asc())


def rate_by_key(clean: DataFrame, key: str = "district", flag: str = "arrest",
                key_type: str = "int", weight: str | None = None) -> DataFrame:
    """Per ``key`` read back as ``key_type``: count and flag share, highest key first."""
    keyed = clean.withColumn(key, _q(key).cast(key_type))
    agg = keyed.groupBy(key).agg(
        n_rows(weight).alias("n"),
        n_rows_where(_q(flag), weight).alias("_hits"),
    )
    agg = agg.select(key, "n", (F.col("_hits") / F.col("n")).alias(f"{flag}_rate"))
    return with_position(agg, _q(key).desc_nulls_last())


def frequency(clean: DataFrame, key: str = "location_description", weight: str | None = None) -> DataFrame:
    """Rows per ``key``, most frequent first, ties by key.

    Keys may be as many as places, so they are ranked over many partitions.
    """
    agg = clean.groupBy(_q(key)).agg(n_rows(weight).alias("n"))
    return ranking.row_number_within(agg, [], [F.col("n").desc(), _q(key).asc()], "position")


def place_arrest_rates(clean: DataFrame, thresholds: DataFrame, key: str = "location_description",
                       flag: str = "arrest") -> DataFrame:
    """Per ``key``: row count and share of rows with ``flag`` true, highest share first among frequent keys.

    A key is frequent from the 75th percentile of all keys' counts on, the
    ``all`` row of ``thresholds``.  Other keys keep their row without a position.
    """
    rates = rate_by_volume(clean, key, flag).drop("position")
    least = F.broadcast(thresholds.where("subset = 'all'").select("p75"))
    judged = rates.crossJoin(least).withColumn("is_frequent", F.col("n") >= F.col("p75")).drop("p75")
    ranked = ranking.row_number_within(judged.where("is_frequent"), [], [F.col(f"{flag}_rate").desc(), _q(key)], "position")
    return ranked.unionByName(judged.where("NOT is_frequent").withColumn("position", F.lit(None).cast("int")))


def filter_flag(df: DataFrame, flag: str = "domestic") -> DataFrame:
    """Rows whose boolean ``flag`` is true; false and null are excluded."""
    return df.where(F.coalesce(_q(flag), F.lit(False)))


def subset_frequency(clean: DataFrame, key: str = "location_description",
                     flag: str = "domestic", weight: str | None = None) -> DataFrame:
    """Rows per ``key`` among rows with ``flag`` true, most frequent first."""
    return frequency(filter_flag(clean, flag), key, weight)


def preview_rows(report: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows of a positioned report, unchanged."""
    return report.where(F.col("position") <= n)


def yearly_counts(clean: DataFrame, key: str = "primary_type", year: str = "year",
                  weight: str | None = None) -> DataFrame:
    """Rows per stored year and key; absent pairs stay absent."""
    return (clean.groupBy(_q(year), _q(key)).agg(n_rows(weight).alias("n"))
            .select(_q(year), _q(key), "n"))


def yearly_trend_changes(clean: DataFrame, key: str = "primary_type", year: str = "year",
                         flag: str = "arrest") -> DataFrame:
    """Per key and stored year: count and flag share, and their change from the previous calendar year.

    The previous year is exactly ``year - 1``; where the key has no rows that
    year the previous values and changes are null.  The yearly table is one
    row per key and year, so the self-join stays small.
    """
    yearly = clean.groupBy(_q(key), _q(year)).agg(F.count(F.lit(1)).alias("n"),
                                                  F.count_if(_q(flag)).alias("_hits"))
    yearly = yearly.select(key, year, "n", (F.col("_hits") / F.col("n")).alias(f"{flag}_rate"))
    prev = yearly.select(F.col(key).alias("_k"), (F.col(year) + 1).alias("_y"), F.col("n").alias("prev_n"),
                         F.col(f"{flag}_rate").alias(f"prev_{flag}_rate"))
    joined = yearly.join(prev, (yearly[key].eqNullSafe(prev["_k"])) & (yearly[year] == prev["_y"]), "left")
    return joined.select(key, year, "n", f"{flag}_rate", "prev_n", (F.col("n") - F.col("prev_n")).alias("n_change"),
                         (F.col(f"{flag}_rate") - F.col(f"prev_{flag}_rate")).alias(f"{flag}_rate_change"))


RATE_BY_VOLUME_SQL = f"""
WITH clean AS ({CLEAN_INCIDENTS_SQL}),
agg AS (SELECT primary_type, count(*) AS n,
               count_if(arrest) / count(*) AS arrest_rate
        FROM clean GROUP BY primary_type)
SELECT primary_type, n, arrest_rate,
       CAST(row_number() OVER (ORDER BY n DESC, primary_type ASC) AS INTEGER) AS position
FROM agg
"""

PREVIEW_ROWS_SQL = f"""
SELECT * FROM ({RATE_BY_VOLUME_SQL}) WHERE position <= 20
"""

RATE_BY_KEY_SQL = f"""
WITH clean AS ({CLEAN_INCIDENTS_SQL}),
agg AS (SELECT CAST(district AS INTEGER) AS district, count(*) AS n,
               count_if(arrest) / count(*) AS arrest_rate
        FROM clean GROUP BY 1)
SELECT district, n, arrest_rate,
       CAST(row_number() OVER (ORDER BY district DESC NULLS LAST) AS INTEGER) AS position
FROM agg
"""

FREQUENCY_SQL = f"""
WITH clean AS ({CLEAN_INCIDENTS_SQL}),
agg AS (SELECT location_description, count(*) AS n FROM clean GROUP BY 1)
SELECT location_description, n,
       CAST(row_number() OVER (ORDER BY n DESC, location_description ASC) AS INTEGER) AS position
FROM agg
"""

SUBSET_FREQUENCY_SQL = f"""
WITH clean AS ({CLEAN_INCIDENTS_SQL}),
agg AS (SELECT location_description, count(*) AS n FROM clean WHERE domestic GROUP BY 1)
SELECT location_description, n,
       CAST(row_number() OVER (ORDER BY n DESC, location_description ASC) AS INTEGER) AS position
FROM agg
"""

YEARLY_COUNTS_SQL = f"""
WITH clean AS ({CLEAN_INCIDENTS_SQL})
SELECT year, primary_type, count(*) AS n FROM clean GROUP BY 1, 2
"""

CATEGORY_TREND_CHANGES_SQL = f"""
WITH clean AS ({CLEAN_INCIDENTS_SQL}),
y AS (SELECT primary_type, year, count(*) AS n, count_if(arrest) / count(*) AS arrest_rate FROM clean GROUP BY 1, 2)
SELECT a.primary_type, a.year, a.n, a.arrest_rate, b.n AS prev_n, a.n - b.n AS n_change,
       a.arrest_rate - b.arrest_rate AS arrest_rate_change
FROM y a LEFT JOIN y b ON a.primary_type = b.primary_type AND b.year = a.year - 1
"""
