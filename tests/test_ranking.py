import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from blotter.operators import ranking


def test_running_sum_matches_window_on_a_skewed_group(spark):
    rng = random.Random(7)
    rows = [("hot", i, rng.randint(0, 5)) for i in range(3000)] + [(f"g{k}", i, rng.randint(0, 5))
                                                                    for k in range(20) for i in range(k + 1)]
    df = spark.createDataFrame(rows, "g string, o bigint, v bigint")
    got = ranking.running_sum_before(df, ["g"], [F.col("o")], F.col("v"), "s", parts=6)
    w = Window.partitionBy("g").orderBy("o").rowsBetween(Window.unboundedPreceding, -1)
    want = df.withColumn("s", F.coalesce(F.sum("v").over(w), F.lit(0)))
    assert sorted(got.select("g", "o", "v", "s").collect()) == sorted(want.select("g", "o", "v", "s").collect())


def test_row_number_descending_order(spark):
    df = spark.createDataFrame([("c", "x", 3), ("c", "y", 3), ("c", "z", 5), ("d", "x", 1)], "g string, v string, n bigint")
    got = ranking.row_number_within(df, ["g"], [F.col("n").desc(), F.col("v").asc()], "r", parts=3)
    assert {(r.g, r.v): r.r for r in got.collect()} == {("c", "z"): 1, ("c", "x"): 2, ("c", "y"): 3, ("d", "x"): 1}
