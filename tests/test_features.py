import pytest
from pyspark.sql import functions as F

from blotter.operators import features
from blotter.plans import reports

from .oracle import assert_same

CASES = [
    ("model_input", features.MODEL_INPUT_SQL),
    ("train_test_split", features.TRAIN_TEST_SPLIT_SQL),
    ("shard_scan", features.SHARD_SCAN_SQL),
    ("cap_per_shard", features.CAP_PER_SHARD_SQL),
    ("index_categories", features.INDEX_CATEGORIES_SQL),
    ("one_hot", features.ONE_HOT_SQL),
    ("assemble_features", features.ASSEMBLE_FEATURES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
def test_matches_reference_sql(spark, sf_mid, name, sql):
    assert_same(getattr(reports, name)(spark, sf_mid), sql, sf_mid)


def test_index_and_one_hot_layout(spark):
    rows = spark.createDataFrame([(v,) for v in "dddbbcca"] + [(None,)], "primary_type string")
    idx = {r.value: (r.n_train, r.idx) for r in features.index_categories(rows, ["primary_type"]).collect()}
    assert idx == {"d": (3, 0), "b": (2, 1), "c": (2, 2), "a": (1, 3)}
    hot = {r.value: (r.vector_size, r.hot_position)
           for r in features.one_hot(features.index_categories(rows, ["primary_type"])).collect()}
    assert hot == {"d": (3, 0), "b": (3, 1), "c": (3, 2), "a": (3, None)}


def test_split_is_stable_across_partitionings(spark):
    ids = spark.range(0, 5000).withColumnRenamed("id", "id")
    one = features.train_test_split(ids.coalesce(1)).collect()
    many = features.train_test_split(ids.repartition(7)).collect()
    assert sorted(one) == sorted(many)
    share = sum(r.is_train for r in one) / len(one)
    assert 0.75 < share < 0.85


def test_cap_keeps_lowest_ids(spark):
    rows = spark.createDataFrame([("part-0001.csv", i) for i in range(30)] + [("manual.csv", 1)], "shard string, id bigint")
    shards = spark.createDataFrame([("part-0001.csv", 30)], "shard string, n_rows bigint")
    got = sorted(r.id for r in features.cap_per_shard(rows, shards, cap=10).collect())
    assert got == list(range(10))


def test_cap_keeps_lowest_ids_of_a_large_shard(spark):
    rows = spark.range(3000).selectExpr("if(id % 10 = 0, 'small', 'large') AS shard", "id")
    kept = features.cap_rows(rows, rows.select("shard").distinct(), 400).collect()
    assert sorted(r.id for r in kept if r.shard == "small") == list(range(0, 3000, 10))
    assert sorted(r.id for r in kept if r.shard == "large") == [i for i in range(3000) if i % 10][:400]


def test_frequent_and_rare_locations_get_the_same_vectors(spark):
    places = ["centre"] * 40 + ["north"] * 5 + ["south"] * 3 + ["east", "west", None]
    rows = spark.createDataFrame([(i, True, 0, "THEFT" if i % 3 else "ARSON", p, 2020, 1, 2, 0) for i, p in enumerate(places)],
                                 "id bigint, is_train boolean, label int, primary_type string, location string, "
                                 "year int, month int, day_of_week int, hour int")
    layout = features.one_hot(features.index_categories(rows))
    unseen = rows.limit(1).withColumns({"id": F.lit(-1).cast("bigint"), "location": F.lit("elsewhere")})
    position = {"centre": 0, "north": 1, "south": 2, "east": 3}
    want = {i: [0 if i % 3 else None, 1 + position[p] if p in position else None, 5, 6, 7] for i, p in enumerate(places) if p}
    for frequent in (0, 1, 4, 5, 1000):
        got = features.assemble_features(rows.union(unseen), layout, frequent).collect()
        assert len(got) == len(want) and all(r.size == 9 for r in got)
        assert {r.id: r.indices for r in got} == {i: [at for at in place if at is not None] for i, place in want.items()}
