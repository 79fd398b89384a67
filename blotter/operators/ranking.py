"""Ranks, running sums and following values within groups, without gathering a group in one task.

A window partitioned by a group key sorts the whole group in a single task,
which stalls when one group holds a large share of the rows.  Here the rows
are range-partitioned by (group, order) instead, so a large group spreads
over many balanced partitions.  Each partition computes its local running
sums per group; the per-partition group totals (at most partitions + groups
rows) give every partition its offset, which a small join adds back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.workspace import checkpoint_root


def _parts(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(int(spark.conf.get("spark.sql.shuffle.partitions", "200")),
               spark.sparkContext.defaultParallelism)


def running_sum_before(df: DataFrame, group: Sequence[str], order: Sequence[Column], value: Column,
                       out: str, parts: int | None = None) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the same group that sort before this one.

    ``order`` must sort the rows of a group uniquely for the result to be
    deterministic.
    """
    group = list(group)
    n = parts or _parts(df)
    checkpoint_root(df.sparkSession)
    ranged = (df.withColumn("_v", value).repartitionByRange(n, *[F.col(g) for g in group], *order)
              .withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True))
    local = Window.partitionBy("_pid", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    with_local = ranged.withColumn("_local", F.coalesce(F.sum("_v").over(local), F.lit(0)))
    totals = ranged.groupBy("_pid", *group).agg(F.sum("_v").alias("_total"))
    earlier = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", *group, F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_off"))
    joined = with_local.join(offsets, ["_pid", *group])
    return joined.withColumn(out, F.col("_local") + F.col("_off")).drop("_v", "_pid", "_local", "_off")


def row_number_within(df: DataFrame, group: Sequence[str], order: Sequence[Column], out: str,
                      parts: int | None = None) -> DataFrame:
    """Add ``out``: the 1-based position of each row within its group by ``order``."""
    ranked = running_sum_before(df, group, order, F.lit(1).cast("bigint"), "_before", parts)
    return ranked.withColumn(out, (F.col("_before") + 1).cast("int")).drop("_before")


def following_value(df: DataFrame, group: str, order: str, out: str, value: Column | None = None,
                    parts: int | None = None) -> DataFrame:
    """Add ``out``: the ``value`` (by default ``order`` itself) of the next row of the same group, null in its last row.

    ``group`` and ``order`` together name a row, and neither is null.  Where a
    group goes on in the next partition, that partition's first row follows.
    """
    checkpoint_root(df.sparkSession)
    ranged = (df.withColumn("_v", F.col(order) if value is None else value).repartitionByRange(parts or _parts(df), group, order)
              .withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True))
    firsts = ranged.groupBy("_pid").agg(F.min(F.struct(F.col(group).alias("g"), F.col(order).alias("o"), "_v")).alias("_first"))
    after = firsts.select("_pid", F.lead("_first").over(Window.orderBy("_pid")).alias("_after"))
    near = ranged.withColumn("_near", F.lead("_v").over(Window.partitionBy("_pid", group).orderBy(order)))
    return near.join(F.broadcast(after), "_pid").withColumn(
        out, F.coalesce("_near", F.when(F.col("_after.g") == F.col(group), F.col("_after._v")))).drop("_pid", "_v", "_near", "_after")
