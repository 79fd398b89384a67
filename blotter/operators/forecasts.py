"""Early warning and forecasts from counts per week and month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.timeparse import LENIENT_SQL, parse_export_date_lenient
from blotter.operators.cleaning import CLEAN_INCIDENTS_SQL
from blotter.operators.hot_spots import grid_cell, on_globe
from blotter.operators.near_repeats import shared_points

SURGE_WEEKS = 52
HOT_CELLS = 100
HALF_LIFE_MONTHS = 36.0
#: Years from which the seasons are learned, and how many rows of all categories together a category's own seasons outweigh.
SEASON_YEARS = 5
SEASON_PRIOR = 200.0


def weekly_surges(clean: DataFrame, weeks: int = SURGE_WEEKS) -> DataFrame:
    """Rows per district, category and week against the mean and deviation of the ``weeks`` before.

    Weeks begin on Monday.  Weeks without rows count as 0 there: they add
    nothing to the sums of the counts and their squares over the range of
    dates, so no row stands for them.  The comparison is null in the first
    ``weeks`` of the table, and the ``surge`` also where the past counts are equal.
    """
    week = F.trunc(parse_export_date_lenient(F.col("date_text")), "week")
    counts = clean.select(F.col("district").cast("int").alias("district"), "primary_type", week.alias("week_start")).where(
        F.col("week_start").isNotNull()).groupBy("district", "primary_type", "week_start").agg(F.count(F.lit(1)).alias("n"))
    number = F.floor(F.unix_date("week_start") / 7)
    past = Window.partitionBy("district", "primary_type").orderBy("_week").rangeBetween(-weeks, -1)
    total, squares = (F.coalesce(F.sum(c).over(past), F.lit(0)) for c in (F.col("n"), F.col("n") * F.col("n")))
    begin = counts.agg(F.min(number).alias("_begin"))
    known = counts.withColumn("_week", number).crossJoin(F.broadcast(begin)).withColumns(
        {"_sum": total, "_squares": squares, "_known": F.col("_week") >= F.col("_begin") + weeks})
    # From whole numbers, so that equal counts give exactly 0.
    spread = F.sqrt(weeks * F.col("_squares") - F.col("_sum") * F.col("_sum")) / weeks
    compared = known.withColumns({"usual": F.when(F.col("_known"), F.col("_sum") / weeks), "spread": F.when(F.col("_known"), spread)})
    return compared.select("district", "primary_type", "week_start", "n", "usual", "spread",
                           F.when(F.col("spread") > 0, (F.col("n") - F.col("usual")) / F.col("spread")).alias("surge"))


def _month_start(number: Column) -> Column:
    return F.make_date(F.floor(number / 12).cast("int"), (number % 12 + 1).cast("int"), F.lit(1))


def monthly_forecast(clean: DataFrame, key: str = "primary_type") -> DataFrame:
    """Expected rows per category in the last twelve known months, and in the twelve after them.

    Each year is forecast from the months before it only: the category's total
    of the last twelve months, dealt to the months by their share in the last
    ``SEASON_YEARS``.  A category of few rows takes most of its seasons from
    all categories together.  ``actual`` is null in months to come.
    """
    date = parse_export_date_lenient(F.col("date_text"))
    monthly = clean.select(key, (F.year(date) * 12 + F.month(date) - 1).alias("_month")).where(F.col("_month").isNotNull()).groupBy(
        key, "_month").agg(F.count(F.lit(1)).alias("n"))
    # From here on there is one row per category and month.
    last = monthly.agg(F.max("_month").alias("_last"))
    years = monthly.crossJoin(F.broadcast(last)).withColumn("_from", F.explode(F.array(F.col("_last") - 11, F.col("_last") + 1)))
    age = F.col("_from") - F.col("_month")
    seasons = [F.coalesce(F.sum(F.when(age.between(1, 12 * SEASON_YEARS) & (F.col("_month") % 12 == m), F.col("n"))), F.lit(0))
               for m in range(12)]
    recent = F.coalesce(F.sum(F.when(age.between(1, 12), F.col("n"))), F.lit(0))
    actual = F.map_from_entries(F.collect_list(F.when(age.between(-11, 0), F.struct("_month", "n"))))
    own = years.groupBy(key, "_from", "_last").agg(F.array(*seasons).alias("_own"), recent.alias("_recent"), actual.alias("_actual"))
    every = years.groupBy("_from").agg(F.array(*seasons).alias("_every"))

    def total(counts: str) -> Column:
        return F.aggregate(counts, F.lit(0).cast("bigint"), lambda a, b: a + b)

    dealt = own.join(F.broadcast(every), "_from").withColumns({"_n": total("_own"), "_all": total("_every")}).select(
        "*", F.explode(F.sequence("_from", F.col("_from") + 11)).alias("_month"))
    season = (F.col("_month") % 12).cast("int")
    general = F.when(F.col("_all") > 0, F.get("_every", season) / F.col("_all")).otherwise(1 / 12)
    share = (F.get("_own", season) + SEASON_PRIOR * general) / (F.col("_n") + SEASON_PRIOR)
    held_out = F.col("_from") <= F.col("_last")
    return dealt.select(key, _month_start(F.col("_month")).alias("month_start"), held_out.alias("is_holdout"),
                        F.when(held_out, F.coalesce(F.try_element_at("_actual", "_month"), F.lit(0))).alias("actual"),
                        (F.col("_recent") * share).alias("forecast"))


def next_month_hot_cells(clean: DataFrame, top: int = HOT_CELLS, half_life: float = HALF_LIFE_MONTHS) -> DataFrame:
    """The ``top`` grid cells expected to have the most rows, for each of the last twelve known months and the next one.

    ``expected`` is the weighted mean of a cell's monthly rows before that
    month, whose weight halves every ``half_life`` months.  Positions given
    with more than one district stand in for unknown places and are left out.
    """
    date = parse_export_date_lenient(F.col("date_text"))
    dated = on_globe(clean).where(date.isNotNull())
    spot = ["latitude", "longitude"]
    placed = dated.join(shared_points(dated, *spot), spot, "left_anti")
    monthly = placed.select(grid_cell().alias("cell"), (F.year(date) * 12 + F.month(date) - 1).alias("month")).groupBy("cell", "month").agg(
        F.count(F.lit(1)).alias("n"))
    bounds = dated.agg(F.max(F.year(date) * 12 + F.month(date) - 1).alias("last"), F.min(F.year(date) * 12 + F.month(date) - 1).alias("begin"))
    known = monthly.crossJoin(F.broadcast(bounds))
    # Each month's rows speak for all later months asked about, and are the outcome of their own.
    asked = known.withColumn("ask", F.explode(F.sequence(F.greatest("month", F.col("last") - 11), F.col("last") + 1)))
    age = F.col("ask") - F.col("month")
    fade = 0.5 ** (1 / half_life)
    # The weights of all months since the table begins add up to this.
    weights = fade * (1 - F.pow(F.lit(fade), F.col("ask") - F.col("begin"))) / (1 - fade)
    cells = asked.groupBy("cell", "ask", "last", "begin").agg(
        F.sum(F.when(age > 0, F.col("n") * F.pow(F.lit(fade), age))).alias("weighed"), F.sum(F.when(age == 0, F.col("n"))).alias("now"))
    expected = cells.where("weighed IS NOT NULL").withColumn("expected", F.col("weighed") / weights)
    order = Window.partitionBy("ask").orderBy(F.desc("expected"), "cell")
    return expected.withColumn("position", F.row_number().over(order)).where(F.col("position") <= top).select(
        _month_start(F.col("ask")).alias("month_start"), "position", "cell.cell_lat", "cell.cell_lon", "expected",
        F.when(F.col("ask") <= F.col("last"), F.coalesce("now", F.lit(0))).alias("actual"))


WEEKLY_SURGES_SQL = f"""
WITH clean AS ({CLEAN_INCIDENTS_SQL}),
w AS (SELECT CAST(district AS INTEGER) AS district, primary_type,
             CAST(date_trunc('week', {LENIENT_SQL.format(t='date_text')}) AS DATE) AS week_start, count(*) AS n
      FROM clean WHERE {LENIENT_SQL.format(t='date_text')} IS NOT NULL GROUP BY 1, 2, 3),
past AS (
  SELECT a.district, a.primary_type, a.week_start, a.n, sum(coalesce(b.n, 0)) AS s, sum(coalesce(b.n * b.n, 0)) AS q
  FROM w a LEFT JOIN w b ON a.district = b.district AND a.primary_type = b.primary_type
    AND b.week_start < a.week_start AND b.week_start >= a.week_start - INTERVAL 52 WEEK GROUP BY 1, 2, 3, 4),
k AS (SELECT *, week_start >= (SELECT min(week_start) FROM w) + INTERVAL 52 WEEK AS known,
             s / 52 AS m, sqrt(52 * q - s * s) / 52 AS d FROM past)
SELECT district, primary_type, week_start, n, CASE WHEN known THEN m END AS usual, CASE WHEN known THEN d END AS spread,
       CASE WHEN known AND d > 0 THEN (n - m) / d END AS surge
FROM k
"""
