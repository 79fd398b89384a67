"""Kernel density curves over years, and spatial summaries for heat maps.

Density curves are computed from per-category yearly counts, which an
aggregate has already reduced to at most (years x categories) rows; the
evaluation grid is generated per category with ``sequence`` and joined to the
category's points, so no curve is ever computed on the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter import presets
from blotter.operators.cleaning import CLEAN_INCIDENTS_SQL
from blotter.operators.quantiles import LABEL_QUARTILES_SQL
from blotter.operators.summaries import YEARLY_COUNTS_SQL

_SQRT_2PI = math.sqrt(2 * math.pi)


def _grid(stats: DataFrame, key: str, points: int, cut: float) -> DataFrame:
    lo = F.col("_min") - cut * F.col("_h")
    hi = F.col("_max") + cut * F.col("_h")
    return stats.select(key, "_h", "_norm", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("step"),
                        lo.alias("_lo"), hi.alias("_hi")).select(
        key, "_h", "_norm", "step", (F.col("_lo") + F.col("step") * (F.col("_hi") - F.col("_lo")) / (points - 1)).alias("x"))


def _evaluate(grid: DataFrame, pts: DataFrame, key: str, weight: str | None) -> DataFrame:
    w = F.col("_w") if weight else F.lit(1.0)
    kernel = w * F.exp(-F.pow(F.col("x") - F.col("_x"), 2) / (2 * F.pow(F.col("_h"), 2)))
    joined = grid.join(pts, key)
    return (joined.groupBy(key, "step", "x", "_norm").agg(F.sum(kernel).alias("_s"))
            .select(key, F.col("step").cast("int").alias("step"), "x", (F.col("_s") / F.col("_norm")).alias("density")))


def year_density(yearly: DataFrame, key: str = "primary_type", year: str = "year",
                 bw_factor: float = presets.DENSITY_BANDWIDTH_FACTOR,
                 points: int = presets.DENSITY_GRID_POINTS, cut: float = presets.DENSITY_CUT) -> DataFrame:
    """Gaussian kernel density of each category's years, one point per yearly row.

    Bandwidth ``bw_factor * stddev * m^(-1/5)`` (Scott's rule); the curve is
    evaluated on ``points`` steps from min - cut*h to max + cut*h.  Counts
    are ignored, so categories present in the same years share a curve.
    Categories with fewer than two points or no spread get no rows.
    """
    pts = yearly.select(key, F.col(year).cast("double").alias("_x"))
    stats = pts.groupBy(key).agg(F.count(F.lit(1)).alias("_m"), F.stddev_samp("_x").alias("_s"),
                                 F.min("_x").alias("_min"), F.max("_x").alias("_max"))
    stats = stats.where((F.col("_m") >= 2) & (F.col("_s") > 0))
    stats = stats.withColumn("_h", bw_factor * F.col("_s") * F.pow(F.col("_m"), -0.2))
    stats = stats.withColumn("_norm", F.col("_m") * F.col("_h") * _SQRT_2PI)
    return _evaluate(_grid(stats, key, points, cut), pts, key, None)


def weighted_year_density(yearly: DataFrame, key: str = "primary_type", year: str = "year",
                          weight: str = "n", bw_factor: float = presets.DENSITY_BANDWIDTH_FACTOR,
                          points: int = presets.DENSITY_GRID_POINTS,
                          cut: float = presets.DENSITY_CUT) -> DataFrame:
    """Kernel density of each category's years weighted by ``weight``.

    Uses the reliability-weighted variance and the effective sample size
    ``(sum w)^2 / sum w^2`` in Scott's rule.
    """
    pts = yearly.select(key, F.col(year).cast("double").alias("_x"), F.col(weight).cast("double").alias("_w"))
    first = pts.groupBy(key).agg(F.count(F.lit(1)).alias("_m"), F.sum("_w").alias("_W"),
                                 F.sum(F.col("_w") * F.col("_w")).alias("_V"),
                                 (F.sum(F.col("_w") * F.col("_x")) / F.sum("_w")).alias("_mu"),
                                 F.min("_x").alias("_min"), F.max("_x").alias("_max"))
    spread = pts.join(first.select(key, "_mu"), key).groupBy(key).agg(
        F.sum(F.col("_w") * F.pow(F.col("_x") - F.col("_mu"), 2)).alias("_ss"))
    stats = first.join(spread, key).withColumn(
        "_s", F.sqrt(F.col("_ss") / (F.col("_W") - F.col("_V") / F.col("_W"))))
    stats = stats.where((F.col("_m") >= 2) & (F.col("_s") > 0))
    stats = stats.withColumn("_h", bw_factor * F.col("_s") * F.pow(F.col("_W") * F.col("_W") / F.col("_V"), -0.2))
    stats = stats.withColumn("_norm", F.col("_W") * F.col("_h") * _SQRT_2PI)
    return _evaluate(_grid(stats, key, points, cut), pts, key, weight)


def band_year_density(density: DataFrame, labelled: DataFrame, key: str = "primary_type") -> DataFrame:
    """Density rows tagged with the band of their category."""
    return density.join(labelled.select(key, "band"), key).select("band", key, "step", "x", "density")


def geo_centre(clean: DataFrame, flag: str = "domestic", lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Mean position of all rows and of rows with ``flag`` true, from one scan."""
    on = F.coalesce(F.col(flag), F.lit(False))
    wide = clean.agg(F.count(F.lit(1)).alias("n0"), F.avg(lat).alias("a0"), F.avg(lon).alias("o0"),
                     F.count_if(on).alias("n1"), F.avg(F.when(on, F.col(lat))).alias("a1"),
                     F.avg(F.when(on, F.col(lon))).alias("o1"))
    return wide.select(F.inline(F.array(
        F.struct(F.lit("all").alias("subset"), F.col("n0").alias("n"), F.col("a0").alias("latitude"),
                 F.col("o0").alias("longitude")),
        F.struct(F.lit(flag).alias("subset"), F.col("n1").alias("n"), F.col("a1").alias("latitude"),
                 F.col("o1").alias("longitude")))))


def geo_heat_grid(clean: DataFrame, cell: float = presets.GEO_CELL_DEGREES, flag: str = "domestic",
                  lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Rows per grid cell for all rows and for flagged rows; empty cells absent.

    One aggregate computes both subsets; partial aggregation on the map side
    collapses a heavily shared point before the shuffle.
    """
    on = F.coalesce(F.col(flag), F.lit(False))
    cells = clean.groupBy(F.floor(F.col(lat) / cell).alias("cell_lat"),
                          F.floor(F.col(lon) / cell).alias("cell_lon")).agg(
        F.count(F.lit(1)).alias("_all"), F.count_if(on).alias("_flag"))
    long = cells.select("cell_lat", "cell_lon", F.inline(F.array(
        F.struct(F.lit("all").alias("subset"), F.col("_all").alias("n")),
        F.struct(F.lit(flag).alias("subset"), F.col("_flag").alias("n")))))
    return long.where(F.col("n") > 0).select("subset", "cell_lat", "cell_lon", "n")


_DENSITY_STATS = f"""
pts AS (SELECT primary_type, CAST(year AS DOUBLE) AS x FROM ({YEARLY_COUNTS_SQL})),
st AS (SELECT primary_type, count(*) AS m, stddev_samp(x) AS s, min(x) AS mn, max(x) AS mx
       FROM pts GROUP BY 1 HAVING count(*) >= 2 AND stddev_samp(x) > 0),
h AS (SELECT *, 0.8 * s * pow(m, -0.2) AS bw FROM st),
g AS (SELECT primary_type, bw, m, CAST(k.step AS INTEGER) AS step,
             (mn - 3 * bw) + k.step * ((mx + 3 * bw) - (mn - 3 * bw)) / 199 AS x
      FROM h, range(0, 200) k(step))
"""

YEAR_DENSITY_SQL = f"""
WITH {_DENSITY_STATS}
SELECT g.primary_type, g.step, g.x,
       sum(exp(-pow(g.x - pts.x, 2) / (2 * pow(g.bw, 2)))) / (g.m * g.bw * sqrt(2 * pi())) AS density
FROM g JOIN pts USING (primary_type) GROUP BY g.primary_type, g.step, g.x, g.m, g.bw
"""

WEIGHTED_YEAR_DENSITY_SQL = f"""
WITH pts AS (SELECT primary_type, CAST(year AS DOUBLE) AS x, CAST(n AS DOUBLE) AS w FROM ({YEARLY_COUNTS_SQL})),
f AS (SELECT primary_type, count(*) AS m, sum(w) AS tw, sum(w * w) AS tv, sum(w * x) / sum(w) AS mu,
             min(x) AS mn, max(x) AS mx FROM pts GROUP BY 1),
sp AS (SELECT primary_type, sum(w * pow(x - mu, 2)) AS ss FROM pts JOIN f USING (primary_type) GROUP BY 1),
st AS (SELECT f.*, sqrt(ss / (tw - tv / tw)) AS s FROM f JOIN sp USING (primary_type)),
h AS (SELECT *, 0.8 * s * pow(tw * tw / tv, -0.2) AS bw FROM st WHERE m >= 2 AND s > 0),
g AS (SELECT primary_type, bw, tw, CAST(k.step AS INTEGER) AS step,
             (mn - 3 * bw) + k.step * ((mx + 3 * bw) - (mn - 3 * bw)) / 199 AS x
      FROM h, range(0, 200) k(step))
SELECT g.primary_type, g.step, g.x,
       sum(pts.w * exp(-pow(g.x - pts.x, 2) / (2 * pow(g.bw, 2)))) / (g.tw * g.bw * sqrt(2 * pi())) AS density
FROM g JOIN pts USING (primary_type) GROUP BY g.primary_type, g.step, g.x, g.tw, g.bw
"""

BAND_YEAR_DENSITY_SQL = f"""
SELECT l.band, d.primary_type, d.step, d.x, d.density
FROM ({YEAR_DENSITY_SQL}) d JOIN ({LABEL_QUARTILES_SQL}) l USING (primary_type)
"""

GEO_CENTRE_SQL = f"""
WITH clean AS ({CLEAN_INCIDENTS_SQL})
SELECT 'all' AS subset, count(*) AS n, avg(latitude) AS latitude, avg(longitude) AS longitude FROM clean
UNION ALL
SELECT 'domestic', count(*), avg(latitude), avg(longitude) FROM clean WHERE domestic
"""

GEO_HEAT_GRID_SQL = f"""
WITH clean AS ({CLEAN_INCIDENTS_SQL})
SELECT 'all' AS subset, CAST(floor(latitude / 0.05) AS BIGINT) AS cell_lat,
       CAST(floor(longitude / 0.05) AS BIGINT) AS cell_lon, count(*) AS n FROM clean GROUP BY 2, 3
UNION ALL
SELECT 'domestic', CAST(floor(latitude / 0.05) AS BIGINT), CAST(floor(longitude / 0.05) AS BIGINT), count(*)
FROM clean WHERE domestic GROUP BY 2, 3
"""
