"""Random forests over one-hot encoded rows, without ever filling in the zeros.

A row is the few vector positions that are set (``hot``) and some plain values
(``numbers``, at the end of the vector).  Trees grow level by level.  In each
level the rows count, for every open node, the labels behind the features that
the node may split on; the best split of a node follows from these counts.
Memory and work follow the rows, not the width of the vector.

Each tree weighs the rows anew (bootstrap sampling) and each node looks at
about the square root of all features, drawn at random.  Both draws are hashes
of the row's or feature's own values, so a forest depends on the rows only.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter import presets

COUNTS = "node long, feature long, value double, n double, hits double"
#: Rows that are sent down the trees together.
CHUNK_ROWS = 100_000
#: How often a row is drawn into a tree's sample, by 16 random bits: Poisson with mean 1.
_DRAWS = np.searchsorted(np.cumsum([math.exp(-1) / math.factorial(k) for k in range(8)]), (np.arange(65536) + 0.5) / 65536).astype(np.float64)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of unsigned integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _holders(hot: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All set positions in order, and the row that holds each."""
    order = np.argsort(hot.T.ravel(), kind="stable")
    return hot.T.ravel()[order], order % max(1, len(hot))


class Forest:
    """The nodes of all trees as arrays; node ``t`` is the root of tree ``t``.

    A row goes to ``child + 1`` if position ``feature`` is set, or the plain value there exceeds ``value``; else to ``child``.
    """

    def __init__(self, size: int, n_numbers: int, trees: int, seed: int):
        self.size, self.n_numbers, self.trees, self.seed = size, n_numbers, trees, seed
        self.nodes = pd.DataFrame({"tree": np.arange(trees), "depth": 0, "feature": -1, "value": 0.0, "child": -1, "n": 0.0, "hits": 0.0})

    @classmethod
    def of_nodes(cls, nodes: pd.DataFrame, size: int, n_numbers: int) -> Forest:
        """A stored forest, ready to score rows."""
        forest = cls(size, n_numbers, int((nodes["depth"] == 0).sum()), 0)
        forest.nodes = nodes.sort_values("node").drop(columns="node").reset_index(drop=True)
        return forest

    def ends(self, hot: np.ndarray, numbers: np.ndarray, wanted: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """For each tree with ``wanted`` nodes, the node in which every row ends; rows on their way to none of them may stop early."""
        for t, at, stands_for in self._marked(hot, numbers, wanted, *_holders(hot)):
            yield t, stands_for[at]

    def _marked(self, hot: np.ndarray, numbers: np.ndarray, wanted: np.ndarray, positions: np.ndarray,
                holders: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """The same as ``ends``, as a mark for every row and the node that each mark stands for.

        A split touches only the rows that go right.  The others keep the mark they bear, which from then on stands for the
        left child.  Few rows share a set position, so most splits cost next to nothing.
        """
        tree, feature, value, child = (self.nodes[c].to_numpy() for c in ("tree", "feature", "value", "child"))
        inner, leads = np.flatnonzero(child >= 0), wanted.copy()
        for _ in range(int(self.nodes["depth"].max())):
            leads[inner] |= leads[child[inner]] | leads[child[inner] + 1]
        inner = inner[leads[inner]]
        held = (np.searchsorted(positions, feature[inner], side) for side in ("left", "right"))
        splits: dict[int, list[tuple]] = {}
        for t, *split in zip(*(c.tolist() for c in (tree[inner], inner, feature[inner], value[inner], child[inner], *held))):
            splits.setdefault(t, []).append(split)
        first = self.size - self.n_numbers
        for t in np.flatnonzero(leads[:self.trees]).tolist():
            at, stands_for, mark = np.full(len(hot), t), np.arange(len(child)), {t: t}
            for node, f, limit, left, start, stop in splits.get(t, ()):  # parents come before their children
                own = mark.pop(node)
                if f >= first:
                    right = np.flatnonzero((at == own) & (numbers[:, f - first] > limit))
                else:
                    right = holders[start:stop]
                    right = right[at[right] == own]
                at[right] = left + 1
                stands_for[own] = left
                mark[left], mark[left + 1] = own, left + 1
            yield t, at, stands_for

    def choices(self, opened: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The features that each of the ``opened`` nodes may split on, as pairs of node and feature."""
        share = np.uint64((2**64 - 1) // max(1, math.isqrt(self.size)))
        own = _mixed(opened.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(self.seed))
        marks = np.arange(1, self.size + 1, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)
        drawn = [np.flatnonzero((one ^ marks) * np.uint64(0xBF58476D1CE4E5B9) <= share) for one in own]
        return np.repeat(opened, [len(features) for features in drawn]), np.concatenate(drawn)

    def counts(self, hot: np.ndarray, numbers: np.ndarray, label: np.ndarray, draw: np.ndarray, opened: np.ndarray,
               choices: tuple[np.ndarray, np.ndarray] | None = None) -> pd.DataFrame:
        """Labels behind each feature that the ``opened`` nodes may split on (their ``choices``).

        Only rows with such a feature are looked at.  Feature -1 stands for all rows of a root; those of other nodes are
        known since their parent was split.
        """
        is_open = np.zeros(len(self.nodes), bool)
        is_open[opened] = True
        first, found = self.size - self.n_numbers, []
        positions, holders = _holders(hot)
        node, feature = choices or self.choices(opened)
        start, stop = (np.searchsorted(positions, feature, side) for side in ("left", "right"))
        trees = self.nodes["tree"].to_numpy()[node]
        by_tree = {t: np.flatnonzero((trees == t) & ((stop > start) | (feature >= first))) for t in range(self.trees)}
        for tree, at, stands_for in self._marked(hot, numbers, is_open, positions, holders):
            salt = np.uint64((self.seed * 1_000_003 + tree + 1) * 0x9E3779B97F4A7C15 % 2**64)

            def add(nodes: np.ndarray, features: np.ndarray, values: np.ndarray, rows: np.ndarray) -> None:
                n = _DRAWS[(_mixed(draw[rows] ^ salt) >> np.uint64(48)).astype(np.int64)]
                some = n > 0
                found.append((nodes[some], features[some], values[some], n[some], (n * label[rows])[some]))

            may = by_tree[tree]
            set_ones = may[feature[may] < first]
            n_held = stop[set_ones] - start[set_ones]
            rows = holders[np.arange(n_held.sum()) + np.repeat(start[set_ones] - np.cumsum(n_held) + n_held, n_held)]
            pair = np.repeat(set_ones, n_held)
            there = stands_for[at[rows]] == node[pair]
            rows, pair = rows[there], pair[there]
            add(node[pair], feature[pair], np.zeros(len(rows)), rows)
            for one in may[feature[may] >= first]:
                rows = np.flatnonzero(stands_for[at] == node[one])
                add(np.full(len(rows), node[one]), np.full(len(rows), feature[one]), numbers[rows, feature[one] - first], rows)
            if is_open[tree]:
                rows = np.arange(len(hot))
                add(np.full(len(rows), tree), np.full(len(rows), -1), np.zeros(len(rows)), rows)
        names = ["node", "feature", "value", "n", "hits"]
        return pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*found))))).groupby(names[:3], as_index=False, sort=False).sum()

    def totals(self, opened: np.ndarray) -> pd.DataFrame:
        """Rows and hits of the ``opened`` nodes below the roots."""
        return self.nodes.loc[opened[opened >= self.trees], ["n", "hits"]].rename_axis("node")

    def grow(self, best: pd.DataFrame, max_depth: int) -> np.ndarray:
        """Split nodes as ``best_splits`` says; returns the new nodes that may be split further."""
        best = best.sort_values("node")
        nodes = self.nodes
        nodes.loc[best["node"], ["n", "hits"]] = best[["n", "hits"]].to_numpy()
        split = best[best["feature"] >= 0]
        at = split["node"].to_numpy()
        child = len(nodes) + 2 * np.arange(len(split))
        nodes.loc[at, "feature"], nodes.loc[at, "value"], nodes.loc[at, "child"] = split["feature"].to_numpy(), split["value"].to_numpy(), child
        right = split[["right_n", "right_hits"]].to_numpy()
        both = np.stack([split[["n", "hits"]].to_numpy() - right, right], axis=1).reshape(-1, 2)
        new = pd.DataFrame({"tree": np.repeat(nodes["tree"].to_numpy()[at], 2), "depth": np.repeat(nodes["depth"].to_numpy()[at] + 1, 2),
                            "feature": -1, "value": 0.0, "child": -1, "n": both[:, 0], "hits": both[:, 1]})
        self.nodes = pd.concat([nodes, new], ignore_index=True)
        mixed = (new["hits"] > 0) & (new["hits"] < new["n"]) & (new["depth"] < max_depth)
        return len(nodes) + np.flatnonzero(mixed)

    def chances(self, hot: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        """Mean share of label 1 in the leaves that each row reaches."""
        share = (self.nodes["hits"] / self.nodes["n"].where(self.nodes["n"] > 0, 1.0)).to_numpy()
        every = np.ones(len(share), bool)
        return sum((share[node] for _, node in self.ends(hot, numbers, every)), np.zeros(len(hot))) / self.trees


def best_splits(counts: pd.DataFrame, first_number: int, totals: pd.DataFrame | None = None) -> pd.DataFrame:
    """Per node the split with the lowest Gini impurity, or feature -1 if none lowers it.

    ``counts`` holds all counts of its nodes; ``totals`` has the rows and hits of nodes that are not roots.
    """
    whole = counts[counts["feature"] < 0].set_index("node")[["n", "hits"]]
    if totals is not None:
        whole = pd.concat([whole, totals[totals.index.isin(counts["node"])]])
    # From the greatest value down, running sums give the rows above each value.
    c = counts[counts["feature"] >= 0].sort_values(["node", "feature", "value"], ascending=[True, True, False])
    sums = c.groupby(["node", "feature"])[["n", "hits"]].cumsum()
    plain = (c["feature"] >= first_number).to_numpy()
    c = c.assign(right_n=np.where(plain, sums["n"] - c["n"], c["n"]), right_hits=np.where(plain, sums["hits"] - c["hits"], c["hits"]))
    c = c.drop(columns=["n", "hits"]).join(whole, on="node")
    left_n, left_hits = c["n"] - c["right_n"], c["hits"] - c["right_hits"]
    c = c[(c["right_n"] > 0) & (left_n > 0)].assign(gain=lambda d: (
        d["right_hits"] ** 2 / d["right_n"] + (d["hits"] - d["right_hits"]) ** 2 / (d["n"] - d["right_n"]) - d["hits"] ** 2 / d["n"]))
    c = c[c["gain"] > 1e-9 * c["n"]].sort_values(["node", "gain", "feature", "value"], ascending=[True, False, True, True]).drop_duplicates("node")
    best = whole.join(c.set_index("node")[["feature", "value", "right_n", "right_hits"]]).reset_index()
    return best.fillna({"feature": -1, "value": 0.0, "right_n": 0.0, "right_hits": 0.0}).astype({"node": "int64", "feature": "int64"})


BEST = "node long, n double, hits double, feature long, value double, right_n double, right_hits double"


def grown(forest: Forest, count: Callable[[Forest, np.ndarray], pd.DataFrame], max_depth: int) -> Forest:
    """Grow ``forest`` level by level; ``count`` gives the best splits of the open nodes."""
    opened = np.arange(forest.trees)
    for _ in range(max_depth):
        if not len(opened):
            break
        opened = forest.grow(count(forest, opened), max_depth)
    return forest


def _arrays(rows: pd.DataFrame) -> tuple[np.ndarray, ...]:
    """Set positions, plain values, labels and draws of ``rows``."""
    return (np.asfortranarray(rows.filter(like="hot_").to_numpy(np.int64)), np.asfortranarray(rows.filter(like="number_").to_numpy(np.float64)),
            rows["label"].to_numpy(), rows["draw"].to_numpy(np.int64).view(np.uint64))


def _chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The same rows in frames of at least ``CHUNK_ROWS`` rows, but for the last."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= CHUNK_ROWS:
            yield pd.concat(held)
            held = []
    if held:
        yield pd.concat(held)


def fit(rows: DataFrame, size: int, n_numbers: int, trees: int = presets.FOREST_NUM_TREES, max_depth: int = presets.FOREST_MAX_DEPTH,
        seed: int = presets.FOREST_SEED) -> Forest:
    """Fit a forest on stored ``rows``.

    Their columns are set positions (``hot_...``, -1 for none), plain values
    (``number_...``), the ``label`` (0 or 1) and a 64-bit hash of the row, ``draw``.
    """
    def count(forest: Forest, opened: np.ndarray) -> pd.DataFrame:
        sent = rows.sparkSession.sparkContext.broadcast((forest, opened, forest.choices(opened)))
        totals = forest.totals(opened)

        def count_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            grown_so_far, nodes, choices = sent.value
            for chunk in _chunks(batches):
                yield grown_so_far.counts(*_arrays(chunk), nodes, choices)

        counts = rows.mapInPandas(count_rows, COUNTS).groupBy("node", "feature", "value").agg(F.sum("n").alias("n"), F.sum("hits").alias("hits"))
        first_number = size - n_numbers
        best = counts.groupBy(F.pmod("node", F.lit(16)).alias("part")).applyInPandas(lambda c: best_splits(c, first_number, totals), BEST).toPandas()
        sent.unpersist()
        return best

    return grown(Forest(size, n_numbers, trees, seed), count, max_depth)


def fit_locally(rows: pd.DataFrame, size: int, n_numbers: int, trees: int = presets.FOREST_NUM_TREES, max_depth: int = presets.FOREST_MAX_DEPTH,
                seed: int = presets.FOREST_SEED) -> Forest:
    """The same forest as ``fit`` gives, for a group of few rows within one task."""
    arrays = _arrays(rows)
    return grown(Forest(size, n_numbers, trees, seed),
                 lambda forest, opened: best_splits(forest.counts(*arrays, opened), size - n_numbers, forest.totals(opened)), max_depth)


def predicted(forest: Forest, rows: pd.DataFrame) -> np.ndarray:
    """The chance of label 1 of each encoded row."""
    return forest.chances(*_arrays(rows)[:2])
