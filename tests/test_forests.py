import numpy as np
import pandas as pd

from blotter.operators import forests


def _rows(n, size):
    """Made-up encoded rows: position 3 and high numbers make label 1 likely."""
    draw = np.random.default_rng(5)
    rows = pd.DataFrame({"hot_0": draw.integers(0, 8, n), "hot_1": draw.integers(8, size - 1, n), "number_0": draw.integers(0, 24, n).astype(float)})
    chance = 0.1 + 0.6 * (rows["hot_0"] == 3) + 0.2 * (rows["number_0"] > 15)
    return rows.assign(label=(draw.random(n) < chance).astype(int), draw=draw.integers(-2**62, 2**62, n))


def test_a_forest_over_a_million_positions_is_the_same_on_spark_and_in_one_task(spark):
    size = 1_000_000
    rows = _rows(20_000, size)
    local = forests.fit_locally(rows, size, 1, trees=3, max_depth=4)
    spread = forests.fit(spark.createDataFrame(rows).repartition(5), size, 1, trees=3, max_depth=4)
    pd.testing.assert_frame_equal(local.nodes, spread.nodes, check_dtype=False)
    assert local.nodes["depth"].max() == 4 and local.size == size


def test_best_splits_equal_those_of_a_plain_search():
    rows = _rows(300, 12)
    forest = forests.Forest(12, 1, 1, 42)
    counts = forest.counts(*forests._arrays(rows), np.array([0]))
    best = forests.best_splits(counts, 11).iloc[0]
    weight = forests._DRAWS[(forests._mixed(rows["draw"].to_numpy().view(np.uint64) ^ np.uint64((42 * 1_000_003 + 1) * 0x9E3779B97F4A7C15 % 2**64)) >> np.uint64(48)).astype(int)]

    def impurity(chosen):
        n, hits = weight[chosen].sum(), (weight * rows["label"])[chosen].sum()
        return 2 * hits * (n - hits) / n if n else 0.0

    tried = []
    for feature, value in counts.loc[counts["feature"] >= 0, ["feature", "value"]].itertuples(index=False):
        right = (rows["number_0"] > value if feature == 11 else (rows["hot_0"] == feature) | (rows["hot_1"] == feature)).to_numpy()
        tried.append((impurity(right) + impurity(~right), feature, value))
    right = (rows["number_0"] > best["value"] if best["feature"] == 11 else (rows["hot_0"] == best["feature"]) | (rows["hot_1"] == best["feature"])).to_numpy()
    assert abs(impurity(right) + impurity(~right) - min(tried)[0]) < 1e-9
    assert (best["n"], best["hits"]) == (weight.sum(), (weight * rows["label"]).sum())


def test_the_forests_of_all_files_are_fitted_in_one_job(spark):
    from blotter.plans import models

    # Made-up incidents of 60 files: thefts are domestic in odd files, assaults in even ones; the last file has one label.
    rows = [(i, f"part-{s}", ("THEFT", "ASSAULT", "ARSON")[i % 3], f"({i % 4}, 0)", 2020, 1 + i % 12, 1 + i % 7, i % 24,
             int(i % 3 == s % 2 and s < 59), i % 5 > 0) for s in range(60) for i in range(60)]
    table = spark.createDataFrame(rows, "id long, shard string, primary_type string, location string, year int, month int, "
                                        "day_of_week int, hour int, label int, is_train boolean")
    scored = models.score_shards(table, 60, trees=5).toPandas()
    assert set(scored["shard"]) == {f"part-{s}" for s in range(59)} and len(scored) == 59 * 12
    means = scored.groupby(["shard", "label"])["score"].mean().unstack()
    assert (means[1] > means[0]).mean() > 0.9


def test_every_row_ends_where_its_splits_lead():
    # Tree 0 splits on position 1, then its left child on the plain value at position 3; tree 1 is a single leaf.
    nodes = pd.DataFrame({"node": range(6), "tree": [0, 1, 0, 0, 0, 0], "depth": [0, 0, 1, 1, 2, 2], "feature": [1, -1, 3, -1, -1, -1],
                          "value": [0.0, 0.0, 5.0, 0.0, 0.0, 0.0], "child": [2, -1, 4, -1, -1, -1], "n": 1.0, "hits": 0.0})
    forest = forests.Forest.of_nodes(nodes, 4, 1)
    hot, numbers = np.array([[0, 2], [1, 2], [-1, 1], [0, -1]]), np.array([[6.0], [6.0], [1.0], [5.0]])
    ends = {tree: node.tolist() for tree, node in forest.ends(hot, numbers, np.ones(6, bool))}
    assert ends == {0: [5, 3, 3, 4], 1: [1, 1, 1, 1]}
    only_right = dict(forest.ends(hot, numbers, np.arange(6) == 3))
    assert list(only_right) == [0] and (only_right[0] == 3).tolist() == [False, True, True, False]


def test_only_rows_with_a_chosen_feature_are_counted_below_the_roots():
    rows, size = _rows(5_000, 400), 400
    forest = forests.fit_locally(rows, size, 1, trees=2, max_depth=3)
    opened = np.flatnonzero((forest.nodes["depth"] == 3) & (forest.nodes["hits"] > 0))
    node, feature = forest.choices(opened)
    arrays = forests._arrays(rows)
    counts = forest.counts(*arrays, opened, (node, feature))
    assert len(counts) and set(zip(counts["node"], counts["feature"])) <= set(zip(node, feature))
    at = dict(forest.ends(*arrays[:2], np.ones(len(forest.nodes), bool)))
    expected = {(n, f) for n, f in zip(node, feature) if f < size - 1 and
                ((at[forest.nodes["tree"][n]] == n) & (rows[["hot_0", "hot_1"]] == f).any(axis=1)).any()}
    assert {(n, f) for n, f in zip(counts["node"], counts["feature"]) if f < size - 1} <= expected
    totals = forest.totals(opened)
    assert totals.index.tolist() == opened.tolist() and (totals["n"] >= counts.groupby("node")["n"].max().reindex(opened, fill_value=0)).all()
