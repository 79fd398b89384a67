"""Quantiles of group counts: thresholds, quartile cut points and bands.

The quantiles are taken over per-group counts (one value per place or
category), which an aggregate has already reduced to a small table; the cut
points then travel as a one-row table joined by broadcast, never as driver
literals, so the whole report stays one lazy plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter import presets
from blotter.functions.counts import n_rows, n_rows_where
from blotter.operators.cleaning import CLEAN_INCIDENTS_SQL
from blotter.operators.summaries import RATE_BY_VOLUME_SQL, YEARLY_COUNTS_SQL


def subset_counts(clean: DataFrame, key: str = "location_description",
                  flag: str = "domestic", weight: str | None = None) -> DataFrame:
    """Rows per key for subset 'all' and for subset ``flag`` (rows with the flag true).

    One aggregate serves both subsets; a key appears in the flagged subset
    only when it has flagged rows.
    """
    agg = clean.groupBy(key).agg(n_rows(weight).alias("_all"), n_rows_where(F.col(flag), weight).alias("_flag"))
    long = agg.select(key, F.inline(F.array(
        F.struct(F.lit("all").alias("subset"), F.col("_all").alias("n")),
        F.struct(F.lit(flag).alias("subset"), F.col("_flag").alias("n")))))
    return long.where(F.col("n") > 0).select("subset", key, "n")


def exact_quantile(counts: DataFrame, p: float = 0.75,
                   subsets: Sequence[str] = ("all", "domestic")) -> DataFrame:
    """Per subset: number of groups and the linearly interpolated ``p`` quantile of their counts.

    A subset without groups still gets a row, with a null quantile.
    """
    aggs = []
    for i, s in enumerate(subsets):
        in_s = F.col("subset") == s
        aggs += [F.count_if(in_s).alias(f"k{i}"),
                 F.percentile(F.when(in_s, F.col("n")), F.lit(p)).alias(f"p{i}")]
    wide = counts.agg(*aggs)
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(s).alias("subset"), F.col(f"k{i}").alias("n_places"),
                 F.col(f"p{i}").cast("double").alias("p75"))
        for i, s in enumerate(subsets)])))


def at_or_above_threshold(counts: DataFrame, thresholds: DataFrame, key: str = "location_description") -> DataFrame:
    """Groups whose count reaches their subset's threshold (one threshold row per subset)."""
    joined = counts.join(F.broadcast(thresholds.select("subset", "p75")), "subset")
    return joined.where(F.col("n") >= F.col("p75")).select("subset", key, "n")


def approx_quartiles(counts: DataFrame, column: str = "n",
                     relative_error: float = presets.QUARTILE_RELATIVE_ERROR) -> DataFrame:
    """Quartile cut points of ``column`` from a mergeable rank sketch; always observed values."""
    accuracy = max(1, int(round(1.0 / relative_error)))
    q = F.percentile_approx(F.col(column), [0.25, 0.5, 0.75], accuracy)
    return counts.agg(q.alias("_q")).select(*[F.col("_q")[i].cast("bigint").alias(f"q{i + 1}")
                                             for i in range(3)])


def band_column(n, q1, q2, q3, labels: Sequence[str] = presets.QUARTILE_BANDS):
    """Quartile band of a count: <= q1, <= q2, <= q3, else the top band (null too)."""
    return (F.when(n <= q1, labels[0]).when((n > q1) & (n <= q2), labels[1])
            .when((n > q2) & (n <= q3), labels[2]).otherwise(labels[3]))


def label_quartiles(counts: DataFrame, cuts: DataFrame, key: str = "primary_type") -> DataFrame:
    """Each group with its count and quartile band; equal counts share a band."""
    joined = counts.select(key, "n").crossJoin(F.broadcast(cuts))
    return joined.select(key, "n", band_column(F.col("n"), F.col("q1"), F.col("q2"), F.col("q3")).alias("band"))


def filter_band(labelled: DataFrame, band: str = "Top Quartile", key: str = "primary_type") -> DataFrame:
    """Distinct groups whose band equals ``band`` exactly."""
    return labelled.where(F.col("band") == band).select(key).distinct()


def band_yearly_counts(yearly: DataFrame, labelled: DataFrame, key: str = "primary_type") -> DataFrame:
    """Yearly counts tagged with the band of their group."""
    return yearly.join(labelled.select(key, "band"), key).select("year", key, "band", "n")


_PLACE_COUNTS = f"""
WITH clean AS ({CLEAN_INCIDENTS_SQL})
SELECT 'all' AS subset, location_description, count(*) AS n FROM clean GROUP BY 2
UNION ALL
SELECT 'domestic', location_description, count(*) FROM clean WHERE domestic GROUP BY 2
"""

EXACT_QUANTILE_SQL = f"""
WITH c AS ({_PLACE_COUNTS}), s AS (SELECT * FROM (VALUES ('all'), ('domestic')) t(subset))
SELECT s.subset, count(c.n) AS n_places, quantile_cont(c.n, 0.75) AS p75
FROM s LEFT JOIN c ON c.subset = s.subset GROUP BY s.subset
"""

FREQUENT_PLACES_SQL = f"""
WITH c AS ({_PLACE_COUNTS}), t AS ({EXACT_QUANTILE_SQL})
SELECT c.subset, c.location_description, c.n FROM c JOIN t USING (subset) WHERE c.n >= t.p75
"""

APPROX_QUARTILES_SQL = f"""
WITH r AS (SELECT n, row_number() OVER (ORDER BY n) AS k, count(*) OVER () AS m FROM ({RATE_BY_VOLUME_SQL}))
SELECT max(CASE WHEN k = ceil(0.25 * m) THEN n END) AS q1,
       max(CASE WHEN k = ceil(0.5 * m) THEN n END) AS q2,
       max(CASE WHEN k = ceil(0.75 * m) THEN n END) AS q3
FROM r
"""

LABEL_QUARTILES_SQL = f"""
SELECT r.primary_type, r.n,
  CASE WHEN r.n <= q.q1 THEN 'Bottom Quartile' WHEN r.n <= q.q2 THEN 'Second Quartile'
       WHEN r.n <= q.q3 THEN 'Third Quartile' ELSE 'Top Quartile' END AS band
FROM ({RATE_BY_VOLUME_SQL}) r, ({APPROX_QUARTILES_SQL}) q
"""

FILTER_BAND_SQL = f"SELECT DISTINCT primary_type FROM ({LABEL_QUARTILES_SQL}) WHERE band = 'Top Quartile'"

BAND_YEARLY_COUNTS_SQL = f"""
SELECT y.year, y.primary_type, l.band, y.n
FROM ({YEARLY_COUNTS_SQL}) y JOIN ({LABEL_QUARTILES_SQL}) l USING (primary_type)
"""

PLACE_ARREST_RATES_SQL = f"""
WITH clean AS ({CLEAN_INCIDENTS_SQL}), t AS ({EXACT_QUANTILE_SQL}),
r AS (SELECT location_description, count(*) AS n, count_if(arrest) / count(*) AS arrest_rate FROM clean GROUP BY 1),
f AS (SELECT r.*, r.n >= t.p75 AS is_frequent FROM r, t WHERE t.subset = 'all')
SELECT *, CASE WHEN is_frequent THEN CAST(row_number() OVER (PARTITION BY is_frequent ORDER BY arrest_rate DESC, location_description)
                                          AS INTEGER) END AS position
FROM f
"""
