"""Audits of how records changed after the fact, from their history of versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.instants import wall_clock_instant
from blotter.functions.timeparse import STRICT_SQL, parse_export_time
from blotter.operators.cleaning import recode_column
from blotter.operators.ranking import following_value, row_number_within
from blotter.operators.versions import INCIDENT_HISTORY_SQL

DAY_US = 86_400_000_000
FOLLOW_UP_DAYS = (7, 30, 90, 365)


def _micros(column: str):
    return F.unix_micros(wall_clock_instant(F.col(column)))


def category_moves(history: DataFrame) -> DataFrame:
    """Per pair of categories: how often records moved from one to the other, how many did, and after how many days.

    A record's named states are compared in order; deleted ones and those
    without a category are skipped, and spellings of one category are the
    same.  ``record_share`` is the share of the records that ever had
    ``from_type``.  ``median_days`` is exact: the moves of a pair are ranked,
    and the middle ones picked, over many partitions.
    """
    named = history.where("NOT is_deleted AND primary_type IS NOT NULL").select(
        "id", "valid_from", recode_column(F.col("primary_type")).alias("from_type"))
    following = following_value(named, "id", "valid_from", "next", F.struct("valid_from", F.col("from_type").alias("to_type")))
    moves = following.where(F.col("next.to_type") != F.col("from_type")).select(
        "id", "valid_from", "from_type", F.col("next.to_type").alias("to_type"), (_micros("next.valid_from") - _micros("valid_from")).alias("us"))
    pair = ["from_type", "to_type"]
    counts = moves.groupBy(*pair, "id").agg(F.count(F.lit(1)).alias("n")).groupBy(*pair).agg(
        F.sum("n").alias("n_moves"), F.count(F.lit(1)).alias("n_records"))
    ranked = row_number_within(moves, pair, [F.col("us"), F.col("id"), F.col("valid_from")], "place").join(counts, pair)
    middle = ranked.where((2 * F.col("place")).between(F.col("n_moves"), F.col("n_moves") + 2))
    medians = middle.groupBy(*pair).agg((F.avg("us") / DAY_US).alias("median_days"))
    ever = named.select("from_type", "id").distinct().groupBy("from_type").agg(F.count(F.lit(1)).alias("n_ever"))
    return counts.join(medians, pair).join(ever, "from_type").select(
        *pair, "n_moves", "n_records", (F.col("n_records") / F.col("n_ever")).alias("record_share"), "median_days")


def arrest_delays(history: DataFrame, occurrences: DataFrame, days: Sequence[int] = FOLLOW_UP_DAYS) -> DataFrame:
    """Per category and follow-up time in ``days``: records known that long, and those with an arrest by then.

    ``occurrences`` gives ``id`` and ``date_text`` of every report and
    revision; a record occurred at the earliest time that can be read.  Only
    records followed for the whole time count, so recent ones do not pull the
    share down.  An arrest counts from its first version on, even if taken back.
    """
    occurred = occurrences.select("id", parse_export_time(F.col("date_text")).alias("at")).groupBy("id").agg(F.min("at").alias("occurred"))
    records = history.groupBy("id").agg(
        F.max_by(F.struct("is_deleted", "primary_type"), "valid_from").alias("last"),
        F.min(F.when(F.col("arrest"), F.col("valid_from"))).alias("arrested")).where("NOT last.is_deleted")
    end = history.agg(F.max("valid_from").alias("end"))
    known = records.join(occurred.where("occurred IS NOT NULL"), "id").crossJoin(F.broadcast(end)).select(
        recode_column(F.col("last.primary_type")).alias("primary_type"),
        (_micros("end") - _micros("occurred")).alias("followed"), (_micros("arrested") - _micros("occurred")).alias("delay"))
    counts = known.groupBy("primary_type").agg(*[count for d in days for count in (
        F.count_if(F.col("followed") >= d * DAY_US).alias(f"n{d}"),
        F.count_if((F.col("followed") >= d * DAY_US) & (F.col("delay") <= d * DAY_US)).alias(f"k{d}"))])
    return counts.select("primary_type", F.inline(F.array(*[
        F.struct(F.lit(d).alias("days"), F.col(f"n{d}").alias("n_followed"), F.col(f"k{d}").alias("n_arrested"),
                 F.try_divide(f"k{d}", f"n{d}").alias("arrest_share")) for d in days])))


_RECODED = """CASE primary_type WHEN 'NON-CRIMINAL (SUBJECT SPECIFIED)' THEN 'NON-CRIMINAL' WHEN 'NON - CRIMINAL' THEN 'NON-CRIMINAL'
  WHEN 'CRIM SEXUAL ASSAULT' THEN 'CRIMINAL SEXUAL ASSAULT' ELSE primary_type END"""

CATEGORY_MOVES_SQL = f"""
WITH h AS (SELECT id, valid_from, {_RECODED} AS t FROM ({INCIDENT_HISTORY_SQL}) WHERE NOT is_deleted AND primary_type IS NOT NULL),
p AS (SELECT *, lag(t) OVER w AS from_type, lag(valid_from) OVER w AS since FROM h WINDOW w AS (PARTITION BY id ORDER BY valid_from)),
e AS (SELECT t AS from_type, count(DISTINCT id) AS n_ever FROM h GROUP BY 1)
SELECT from_type, t AS to_type, count(*) AS n_moves, count(DISTINCT id) AS n_records, count(DISTINCT id) / any_value(n_ever) AS record_share,
       median((epoch_us(valid_from) - epoch_us(since)) / {DAY_US}.0) AS median_days
FROM p JOIN e USING (from_type) WHERE from_type <> t GROUP BY 1, 2
"""

ARREST_DELAYS_SQL = f"""
WITH h AS ({INCIDENT_HISTORY_SQL}),
o AS (SELECT id, min({STRICT_SQL.format(t='date_text')}) AS occurred
      FROM (SELECT id, date_text FROM incident_reports UNION ALL SELECT id, date_text FROM incident_revisions) GROUP BY 1),
a AS (SELECT id, min(valid_from) AS arrested FROM h WHERE arrest GROUP BY 1),
r AS (SELECT {_RECODED} AS primary_type, occurred, arrested, (SELECT max(valid_from) FROM h) AS last
      FROM h JOIN o USING (id) LEFT JOIN a USING (id) WHERE valid_to IS NULL AND NOT is_deleted AND occurred IS NOT NULL),
d AS (SELECT CAST(unnest([7, 30, 90, 365]) AS INTEGER) AS days),
c AS (SELECT primary_type, days, count_if(last - occurred >= days * INTERVAL 24 HOUR) AS f,
             count_if(last - occurred >= days * INTERVAL 24 HOUR AND arrested - occurred <= days * INTERVAL 24 HOUR) AS k
      FROM r, d GROUP BY 1, 2)
SELECT primary_type, days, CAST(f AS BIGINT) AS n_followed, CAST(coalesce(k, 0) AS BIGINT) AS n_arrested, CASE WHEN f > 0 THEN coalesce(k, 0) / f END AS arrest_share FROM c
"""
