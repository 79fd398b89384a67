"""Connected components of a link table, without gathering a component in one task.

Links are rewired round by round: each node hands its larger neighbours to its
smallest one, then its smaller neighbours too, until every node of a component
hangs on the smallest.  A round is a grouped minimum and a join; the number of
rounds grows with the logarithm of the component size, and each round's table
is stored in the shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.workspace import stored


def _rewired(links: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or all smaller) neighbours of every node to the smallest of them."""
    turned = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    near = links.union(turned) if larger else links
    least = near.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    joined = near.join(least, "a")
    if larger:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    own = least.select("a", F.col("least").alias("b"))
    return joined.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b")).union(own).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node of its component) for every linked node.

    ``links`` has two columns of one orderable type; rows that link a node to
    itself add nothing, repeated rows count once, and no links give no rows.
    """
    first, second = links.columns
    now = stored(links.where(F.col(first) != F.col(second)).select(
        F.greatest(first, second).alias("a"), F.least(first, second).alias("b")).distinct(), "components")
    before = None
    while True:
        mark = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before or mark[0] == 0:
            break
        before = mark
        now = stored(_rewired(_rewired(now, larger=True), larger=False), "components")
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        now.select("b", "b").distinct())
