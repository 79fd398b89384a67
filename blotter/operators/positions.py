"""Map positions: repair of missing and stand-in ones, and areas that give no address away."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.cleaning import CLEAN_INCIDENTS_SQL
from blotter.operators.hot_spots import CELL_DEGREES, on_globe
from blotter.operators.near_repeats import shared_points
from blotter.workspace import stored

FINEST_LEVEL = 7
MIN_INCIDENTS = 10
PLANAR = ("x_coordinate", "y_coordinate")


def repair_positions(raw: DataFrame) -> DataFrame:
    """Every row with its own position, or else the commonest one of its block and beat, and ``position_source``.

    A position that ``raw`` gives with more than one district stands in for an
    unknown place and is replaced like a missing one.  The commonest position
    is that of most distinct ids, then the smallest; where the block has none,
    position, text and source are null.  ``location`` follows the position.
    """
    columns = [c for c in raw.columns if c not in PLANAR]
    spot = ["latitude", "longitude"]
    # Stored, so that Spark knows how few they are and need not move every row to meet them.
    shared = stored(shared_points(raw, *spot), "shared-points").withColumn("_shared", F.lit(True))
    marked = raw.select(*columns).join(shared, spot, "left")
    usable = F.col("_shared").isNull() & ~F.isnan("latitude") & ~F.isnan("longitude")
    marked = marked.withColumn("_own", F.coalesce(usable & F.col("latitude").isNotNull() & F.col("longitude").isNotNull(), F.lit(False)))
    known = marked.where("_own").select("block", "beat", *spot, "id").distinct().groupBy("block", "beat", *spot).agg(F.count(F.lit(1)).alias("n"))
    best = known.groupBy("block", "beat").agg(F.min(F.struct(-F.col("n"), *spot)).alias("_best"))
    # Only the few rows that need another position meet the blocks.
    own = marked.where("_own").withColumn("position_source", F.lit("own"))
    found = marked.where("NOT _own").join(best, ["block", "beat"], "left").withColumns({
        "latitude": F.col("_best.latitude"), "longitude": F.col("_best.longitude"),
        "position_source": F.when(F.col("_best").isNotNull(), "block")}).drop("_best")
    text = F.when(F.col("position_source").isNotNull(), F.format_string("(%.9f, %.9f)", "latitude", "longitude"))
    return own.unionByName(found).withColumn("location", text).select(*columns, "position_source")


def safe_areas(clean: DataFrame, least: int = MIN_INCIDENTS, cell: float = CELL_DEGREES) -> DataFrame:
    """Squares as small as possible that each stand for at least ``least`` incidents: ``level``, cell and ``n``.

    ``clean`` has an ``id``; each counts once, at its smallest position.  Level
    7 has cells of ``cell`` degrees, and four squares make one of the next
    level.  From the finest level on, each square with enough incidents not
    yet published is published with them.  What never gathers enough stays out.
    """
    spots = on_globe(clean).groupBy("id").agg(F.min(F.struct("latitude", "longitude")).alias("p"))
    waiting = spots.groupBy(F.floor(F.col("p.latitude") / cell).alias("cell_lat"), F.floor(F.col("p.longitude") / cell).alias("cell_lon")).agg(
        F.count(F.lit(1)).alias("n"))
    # Each square of the finest level stands in a row of its own from here on; one aggregate per level follows.
    published = []
    for level in range(FINEST_LEVEL, -1, -1):
        published.append(waiting.where(F.col("n") >= least).select(F.lit(level).alias("level"), "cell_lat", "cell_lon", "n"))
        waiting = waiting.where(F.col("n") < least).groupBy(
            F.floor(F.col("cell_lat") / 2).alias("cell_lat"), F.floor(F.col("cell_lon") / 2).alias("cell_lon")).agg(F.sum("n").alias("n"))
    every = published[0]
    for squares in published[1:]:
        every = every.unionByName(squares)
    return every


REPAIR_POSITIONS_SQL = """
WITH shared AS (SELECT latitude, longitude FROM incident_reports WHERE latitude IS NOT NULL AND longitude IS NOT NULL
                GROUP BY 1, 2 HAVING count(DISTINCT district) > 1),
m AS (SELECT r.*, r.latitude IS NOT NULL AND r.longitude IS NOT NULL AND NOT isnan(r.latitude) AND NOT isnan(r.longitude)
             AND s.latitude IS NULL AS own
      FROM incident_reports r LEFT JOIN shared s ON r.latitude = s.latitude AND r.longitude = s.longitude),
k AS (SELECT block, beat, latitude, longitude, count(DISTINCT id) AS n FROM m WHERE own GROUP BY ALL),
b AS (SELECT * FROM k QUALIFY row_number() OVER (PARTITION BY block, beat ORDER BY n DESC, latitude, longitude) = 1),
f AS (SELECT m.* EXCLUDE (latitude, longitude, location, x_coordinate, y_coordinate, own, source_file), m.source_file,
             CASE WHEN own THEN m.latitude ELSE b.latitude END AS latitude, CASE WHEN own THEN m.longitude ELSE b.longitude END AS longitude,
             CASE WHEN own THEN 'own' WHEN b.latitude IS NOT NULL THEN 'block' END AS position_source
      FROM m LEFT JOIN b ON m.block = b.block AND m.beat = b.beat)
SELECT * EXCLUDE (latitude, longitude, source_file, position_source), latitude, longitude,
       CASE WHEN position_source IS NOT NULL THEN format('({:.9f}, {:.9f})', latitude, longitude) END AS location, source_file, position_source
FROM f
"""

_SAFE_SPOTS = CLEAN_INCIDENTS_SQL.replace("SELECT date_text", "SELECT id, date_text", 1)
_SAFE_LEVELS = ", ".join(f"""
p{i} AS (SELECT {i} AS level, cell_lat, cell_lon, n FROM w{i} WHERE n >= 10),
w{i - 1} AS (SELECT CAST(floor(cell_lat / 2) AS BIGINT) AS cell_lat, CAST(floor(cell_lon / 2) AS BIGINT) AS cell_lon, sum(n) AS n
             FROM w{i} WHERE n < 10 GROUP BY 1, 2)""" for i in range(FINEST_LEVEL, -1, -1)).replace("w-1", "w_rest")

SAFE_AREAS_SQL = f"""
WITH s AS (SELECT id, min(struct_pack(a := latitude, b := longitude)) AS p FROM ({_SAFE_SPOTS})
           WHERE domestic AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 GROUP BY 1),
w7 AS (SELECT CAST(floor(p.a / 0.005) AS BIGINT) AS cell_lat, CAST(floor(p.b / 0.005) AS BIGINT) AS cell_lon, count(*) AS n FROM s GROUP BY 1, 2),
{_SAFE_LEVELS}
{" UNION ALL ".join(f"SELECT CAST(level AS INTEGER) AS level, cell_lat, cell_lon, CAST(n AS BIGINT) AS n FROM p{i}" for i in range(FINEST_LEVEL + 1))}
"""
