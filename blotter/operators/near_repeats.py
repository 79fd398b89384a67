"""Near repeats: incidents that follow another of their kind nearby within a short time.

The question is only whether an earlier incident exists, so pairs are never
listed.  Time is cut into bins as long as the period and the plane into cells
in which any two points lie within the distance.  So an incident that is not the
first of its cell and bin is a repeat, which one pass over each cell tells.  Only
the rest look at the single points around.  There, the two earliest incidents
(of different ids) of a point and bin answer for all the others in that bin, and
the two latest for all in the next, however busy the point is.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.timeparse import STRICT_SQL, parse_export_time
from blotter.operators.cleaning import recode_column
from blotter.workspace import stored

DISTANCE_FEET = 1_000
PERIOD_HOURS = 14 * 24

# Points are searched in cells so many times as wide as the distance: few incidents
# then lie so near an edge that they must be looked up in the next cell, too.
SEARCH_WIDTH = 8


def shared_points(raw: DataFrame, x: str, y: str, area: str = "district") -> DataFrame:
    """Points that ``raw`` gives with more than one area: stand-ins for unknown places."""
    places = raw.where(F.col(area).isNotNull() & F.col(x).isNotNull() & F.col(y).isNotNull())
    return places.groupBy(x, y).agg(F.min(area).alias("_a"), F.max(area).alias("_b")).where("_a < _b").select(x, y)


def located_incidents(raw: DataFrame) -> DataFrame:
    """Distinct ``id``, ``primary_type``, time ``t`` in seconds and point ``x``, ``y`` of incidents with a true place."""
    placed = raw.join(shared_points(raw, "x_coordinate", "y_coordinate"), ["x_coordinate", "y_coordinate"], "left_anti")
    time = parse_export_time(F.col("date_text"))
    seconds = F.unix_date(F.to_date(time)).cast("bigint") * 86400 + F.hour(time) * 3600 + F.minute(time) * 60 + F.second(time)
    known = placed.dropna(subset=["id", "primary_type", "x_coordinate", "y_coordinate"]).where(time.isNotNull())
    return known.select(
        "id", recode_column(F.col("primary_type")).alias("primary_type"), seconds.alias("t"),
        F.col("x_coordinate").cast("bigint").alias("x"), F.col("y_coordinate").cast("bigint").alias("y")).distinct()


def _outermost(rows: DataFrame, place: list[str]) -> DataFrame:
    """The two earliest and two latest rows of different ids for each category, bin and place.

    The earliest stand in their own bin and the latest in the next, where they
    may precede others.
    """
    keys = ["primary_type", "bin", *place]

    def is_outer(order: Column) -> Column:
        # the first row of all, or the first of a second id
        passed = Window.partitionBy(*keys).orderBy(order, "id").rowsBetween(Window.unboundedPreceding, -1)
        low, high = F.min("id").over(passed), F.max("id").over(passed)
        return low.isNull() | ((low == high) & (low != F.col("id")))

    # Dealt by place once, for both orders.
    outer = rows.repartition(*keys).withColumns({"_a": is_outer(F.asc("t")), "_b": is_outer(F.desc("t"))}).where("_a OR _b")
    return outer.select("primary_type", *place, F.col("id").alias("other"), F.col("t").alias("before"), F.explode(F.array_compact(
        F.array(F.when(F.col("_a"), F.col("bin")), F.when(F.col("_b"), F.col("bin") + 1)))).alias("bin"))


def near_repeat_rates(incidents: DataFrame, distance: int = DISTANCE_FEET, hours: int = PERIOD_HOURS) -> DataFrame:
    """Per ``primary_type``: distinct incidents, those that follow another of its kind, and their share.

    ``incidents`` are distinct rows of ``located_incidents``.  One counts as a
    repeat if an incident of the category and of another id happened strictly
    earlier, by at most ``hours``, and at most ``distance`` away.
    """
    period, side = hours * 3600, math.isqrt(distance * distance // 2) + 1
    cell = [F.floor(F.col(at) / side) for at in ("x", "y")]
    keys = ["primary_type", "bin", *cell]
    earlier = Window.partitionBy(*keys).orderBy("t").rangeBetween(Window.unboundedPreceding, -1)
    follows = (F.min("id").over(earlier) != F.col("id")) | (F.max("id").over(earlier) != F.col("id"))
    # Dealt by the cell as an expression, so that it is not moved along as columns.
    dealt = incidents.withColumn("bin", F.floor(F.col("t") / period)).repartition(*keys)
    rows = stored(dealt.withColumn("follows", F.coalesce(follows, F.lit(False))), "incidents")

    def wide(c: Column) -> Column:
        return F.floor(c / (SEARCH_WIDTH * distance + 1))

    around = rows.where("NOT follows").drop("follows")
    for at, name in (("x", "cx"), ("y", "cy")):
        around = around.withColumn(name, F.explode(F.sequence(wide(F.col(at) - distance), wide(F.col(at) + distance))))
    a, p = around.alias("a"), _outermost(rows, ["x", "y"]).alias("p")
    same = (F.col("a.primary_type") == F.col("p.primary_type")) & (F.col("a.bin") == F.col("p.bin")) & (
        F.col("cx") == wide(F.col("p.x"))) & (F.col("cy") == wide(F.col("p.y")))
    precedes = (F.col("other") != F.col("id")) & (F.col("before") < F.col("t")) & (F.col("before") >= F.col("t") - period)
    near = F.expr("(a.x - p.x) * (a.x - p.x) + (a.y - p.y) * (a.y - p.y)") <= distance * distance
    late = a.join(p, same & precedes & near, "left_semi").select("id", "primary_type", "t", "x", "y").distinct()
    counts = rows.select("primary_type", F.lit(1).alias("n"), F.col("follows").cast("int").alias("r")).unionByName(
        late.select("primary_type", F.lit(0).alias("n"), F.lit(1).alias("r")))
    totals = counts.groupBy("primary_type").agg(F.sum("n").alias("n_incidents"), F.sum("r").alias("n_repeats"))
    return totals.withColumn("repeat_share", F.col("n_repeats") / F.col("n_incidents"))


NEAR_REPEAT_RATES_SQL = f"""
WITH p AS (SELECT *, {STRICT_SQL.format(t='date_text')} AS t FROM incident_reports),
shared AS (SELECT x_coordinate, y_coordinate FROM incident_reports GROUP BY 1, 2 HAVING count(DISTINCT district) > 1),
i AS (SELECT DISTINCT id, CASE primary_type WHEN 'NON-CRIMINAL (SUBJECT SPECIFIED)' THEN 'NON-CRIMINAL'
         WHEN 'NON - CRIMINAL' THEN 'NON-CRIMINAL' WHEN 'CRIM SEXUAL ASSAULT' THEN 'CRIMINAL SEXUAL ASSAULT'
         ELSE primary_type END AS primary_type, t, x_coordinate::BIGINT AS x, y_coordinate::BIGINT AS y
  FROM p ANTI JOIN shared USING (x_coordinate, y_coordinate)
  WHERE id IS NOT NULL AND primary_type IS NOT NULL AND t IS NOT NULL AND x_coordinate IS NOT NULL AND y_coordinate IS NOT NULL),
r AS (SELECT DISTINCT a.* FROM i a JOIN i b ON a.primary_type = b.primary_type AND a.id <> b.id AND b.t < a.t
         AND b.t >= a.t - INTERVAL 336 HOUR AND (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) <= 1000000)
SELECT i.primary_type, count(*) AS n_incidents, count(r.id) AS n_repeats, count(r.id) / count(*) AS repeat_share
FROM i LEFT JOIN r USING (id, primary_type, t, x, y) GROUP BY 1
"""
