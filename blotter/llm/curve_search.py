"""Nearest neighbours by inner product over shifted space-filling curves.

Vectors are projected to a few dimensions and ordered along several Hilbert
curves, each with its own projection and shift.  Spark range-partitions every
ordering into windows.  A query is compared with its own window and those
around it on every curve; the candidates of all curves are merged and ranked.

How far to look depends on the vectors: neighbours lie close together on the
curves where vectors form clusters, and far apart where they have no structure.
A few queries are therefore compared with all vectors first, and the reach is
such that the windows hold the wanted share of their true neighbours.

Windows travel as packed rows of bounded size, so neither a query's
neighbourhood nor a group of equal vectors gathers in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.workspace import stored

CURVES = 3
#: Projected dimensions and bits for each; together they fill a 63-bit key.
PROJECTED = 7
KEY_BITS = 9
#: Vectors in a window, and queries compared with a window at once.
WINDOW_ROWS = 4096
#: Queries that measure the reach, and the share of their true neighbours that the windows must hold.
MEASURED_QUERIES = 64
RECALL = 0.95
#: Largest difference between two ways of adding up an inner product, as a share of both lengths.
ROUNDING = 1e-12

#: A window, and the queries in it with the score that each has to beat.
PACKED = ("curve int, part bigint, place int, ids binary, vectors binary, centre binary, radius double, "
          "own_ids array<bigint>, own_floors array<double>, own_vectors binary")
FOUND = "query_id bigint, vec_id bigint, score double"


def hilbert_keys(cells: np.ndarray, bits: int = KEY_BITS) -> np.ndarray:
    """Position along the Hilbert curve of grid cells (rows of non-negative integers below 2 ** bits)."""
    x = cells.astype(np.int64).T.copy()
    top = 1 << bits - 1
    q = top
    while q > 1:
        for i in range(len(x)):
            high = (x[i] & q) > 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & (q - 1))
            x[0] ^= np.where(high, q - 1, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    q = top
    while q > 1:
        turn ^= np.where((x[-1] & q) > 0, q - 1, 0)
        q >>= 1
    x ^= turn
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | axis >> bit & 1
    return key


def _keys(vector: Column, dimension: int) -> Column:
    """The position of each vector on every curve."""

    def place(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        rng = np.random.default_rng(7)
        frames = [(np.linalg.qr(rng.normal(size=(dimension, min(PROJECTED, dimension))))[0], rng.uniform(0, 0.5)) for _ in range(CURVES)]
        for batch in batches:
            if not len(batch):
                yield pd.Series([], dtype=object)
                continue
            unit = np.stack(batch.to_numpy())
            unit = unit / np.abs(unit).max(axis=1, keepdims=True)
            unit /= np.linalg.norm(unit, axis=1, keepdims=True)
            keys = []
            for frame, shift in frames:
                # Projections of unit vectors lie mostly within three standard deviations of zero.
                flat = unit @ frame * np.sqrt(dimension) / 8 + 0.25 + shift
                keys.append(hilbert_keys(np.clip(flat * 2 ** KEY_BITS, 0, 2 ** KEY_BITS - 1)))
            yield pd.Series(list(np.stack(keys, axis=1)))

    return F.pandas_udf(place, "array<bigint>")(vector)


def _in_order(rows: DataFrame) -> DataFrame:
    """Vectors in the order of their curve and key as packed windows of at most WINDOW_ROWS."""
    order, size = ("curve", "key", "vec_id"), WINDOW_ROWS

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, place = None, 0
        for batch in batches:
            waiting = batch if waiting is None else pd.concat([waiting, batch])
            while len(waiting) >= size or waiting["curve"].iat[0] != waiting["curve"].iat[-1]:
                curve = waiting["curve"].to_numpy()
                end = min(size, int((curve == curve[0]).sum()))
                yield window(waiting.iloc[:end], place)
                waiting, place = waiting.iloc[end:], place + 1
                if not len(waiting):
                    waiting = None
                    break
        if waiting is not None and len(waiting):
            yield window(waiting, place)

    def window(rows: pd.DataFrame, place: int) -> pd.DataFrame:
        vectors = np.stack(rows["vector"].to_numpy()).astype("<f8")
        centre, floors, ids = vectors.mean(axis=0), rows["floor"].to_numpy("<f8"), rows["vec_id"].to_numpy("<i8")
        asks = ~np.isnan(floors)
        return pd.DataFrame([(
            rows["curve"].iat[0], rows["part"].iat[0], place, ids.tobytes(), vectors.tobytes(), centre.tobytes(),
            float(np.linalg.norm(vectors - centre, axis=1).max()), ids[asks], floors[asks],
            vectors[asks].tobytes())], columns=[c.split()[0] for c in PACKED.split(", ")])

    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return ranged.select("curve", F.spark_partition_id().cast("bigint").alias("part"), "vec_id", "floor", "vector").mapInPandas(pack, PACKED)


def _search(pairs: DataFrame, k: int, dimension: int) -> DataFrame:
    """The k best vectors of each query: those of the windows it is paired with that reach its floor.

    ``pairs`` has a window and, with the prefix ``own_``, the queries of another.
    """

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (row for batch in batches for row in batch.itertuples()):
            own_ids, floors = np.asarray(row.own_ids, np.int64), np.asarray(row.own_floors, np.float64)
            ids, vectors = np.frombuffer(row.ids, "<i8"), np.frombuffer(row.vectors, "<f8").reshape(-1, dimension)
            queries = np.frombuffer(row.own_vectors, "<f8").reshape(-1, dimension)
            lengths = np.linalg.norm(queries, axis=1)
            margin = ROUNDING * lengths * np.linalg.norm(vectors, axis=1).max()
            # No vector of a window scores more than its centre and radius allow.
            most = queries @ np.frombuffer(row.centre, "<f8") + lengths * row.radius
            asking = np.flatnonzero(most >= floors - margin)
            for at in np.array_split(asking, -(-len(asking) // 256) or 1):
                yield from _best(queries[at], own_ids[at], floors[at] - margin[at], margin[at], vectors, ids, k)

    return _ranked(pairs.mapInPandas(compare, FOUND), k)


def _best(queries: np.ndarray, query_ids: np.ndarray, floors: np.ndarray, margin: np.ndarray, vectors: np.ndarray,
          ids: np.ndarray, k: int) -> Iterator[pd.DataFrame]:
    rough = queries @ vectors.T
    rough[query_ids[:, None] == ids] = -np.inf
    if len(ids) > k:
        floors = np.maximum(floors, np.partition(rough, len(ids) - k, axis=1)[:, len(ids) - k] - 2 * margin)
    asked, found = np.nonzero((rough >= floors[:, None]) & (rough > -np.inf))
    scores = np.empty(len(asked))
    for start in range(0, len(asked), WINDOW_ROWS):
        part = slice(start, start + WINDOW_ROWS)
        # Summed vector by vector, so equal vectors get equal scores wherever they lie.
        scores[part] = (vectors[found[part]] * queries[asked[part]]).sum(axis=1)
    order = np.lexsort((ids[found], -scores, asked))
    place = np.arange(len(order)) - np.searchsorted(asked, asked[order])
    best = order[place < k]
    yield pd.DataFrame({"query_id": query_ids[asked[best]], "vec_id": ids[found[best]], "score": scores[best]})


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def usable_vectors(table: DataFrame, vec_id: str, vector: str) -> tuple[DataFrame, int]:
    """Ids and vectors that can be compared, and their dimension (the most frequent length).

    Vectors that are null, zero, of another length or with null or non-finite
    components take no part, nor do rows without an id.  Of rows with the same
    id the one with the largest vector counts.
    """
    values = F.col("vector")
    broken = F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = table.select(F.col(vec_id).alias("vec_id"), F.col(vector).cast("array<double>").alias("vector")).where(
        F.col("vec_id").isNotNull() & values.isNotNull() & ~broken & F.exists(values, lambda x: x != 0))
    lengths = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    dimension = lengths["size"] if lengths else 1
    return rows.where(F.size("vector") == dimension).groupBy("vec_id").agg(F.max("vector").alias("vector")), dimension


OWN = ("own_ids", "own_floors", "own_vectors")


def _against_all(asking: DataFrame, first: DataFrame, n_windows: int, k: int, dimension: int) -> DataFrame:
    """The k best of all vectors for the ``asking`` ones, from those windows of the first curve that may hold them."""
    every = F.explode(F.sequence(F.lit(1), F.lit(max(1, n_windows)))).alias("number")
    queries = _in_order(asking.select("vec_id", "vector", "floor", F.lit(0).alias("curve"), F.col("keys")[0].alias("key")))
    return _search(queries.select(every, *OWN).join(first, "number"), k, dimension)


def _with_floors(asking: DataFrame, found: DataFrame, k: int) -> DataFrame:
    """The queries of each window with the score of their k-th best vector ``found`` as the one to beat."""
    least = found.where(F.col("rank") == k).select("query_id", F.col("score").alias("least"))
    each = asking.select("curve", "number", F.posexplode("own_ids").alias("place", "query_id")).join(least, "query_id", "left")
    # A window has at most WINDOW_ROWS queries.
    listed = F.array_sort(F.collect_list(F.struct("place", F.coalesce("least", F.lit(float("-inf"))).alias("floor"))))
    floors = each.groupBy("curve", "number").agg(F.transform(listed, lambda x: x["floor"]).alias("own_floors"))
    return asking.drop("own_floors").join(floors, ["curve", "number"])


def _reach(measured: DataFrame, windows: DataFrame) -> int:
    """How many windows to each side hold RECALL of the ``measured`` true neighbours on at least one curve."""
    pairs = [(row.query_id, row.vec_id) for row in measured.select("query_id", "vec_id").collect()]
    wanted = np.unique(np.array(pairs, np.int64))

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (row for batch in batches for row in batch.itertuples()):
            ids = np.frombuffer(row.ids, "<i8")
            yield pd.DataFrame({"vec_id": ids[np.isin(ids, wanted)], "curve": row.curve, "number": row.number})

    places = np.zeros((len(wanted), CURVES), np.int64)
    for row in windows.select("curve", "number", "ids").mapInPandas(find, "vec_id bigint, curve int, number int").collect():
        places[np.searchsorted(wanted, row.vec_id), row.curve] = row.number
    if not pairs:
        return 1
    ends = np.searchsorted(wanted, np.array(pairs, np.int64))
    gaps = np.sort(np.abs(places[ends[:, 0]] - places[ends[:, 1]]).min(axis=1))
    return max(1, int(gaps[int(np.ceil(RECALL * len(gaps))) - 1]))


def nearest(table: DataFrame, is_query: Column, k: int, vec_id: str = "vec_id", vector: str = "embedding",
            exact: bool = False) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the k vectors with the largest inner product per query.

    ``is_query`` selects the queries by ``vec_id``; a query does not find
    itself.  Equal scores go to the smaller id.  Scores are exact; of the true
    neighbours about RECALL or more are found.  With ``exact``, every window that
    may hold a better vector is searched as well, so that none is missed.
    """
    vectors, dimension = usable_vectors(table, vec_id, vector)
    floor = F.when(is_query, float("-inf")).otherwise(float("nan")).alias("floor")
    keyed = stored(vectors.select("vec_id", "vector", floor, _keys(F.col("vector"), dimension).alias("keys")), "vectors")
    placed = keyed.select("vec_id", "vector", "floor", F.posexplode("keys").alias("curve", "key"))
    packed = stored(_in_order(placed), "vector-windows")
    numbers = packed.select("curve", "part", "place").withColumn(
        "number", F.row_number().over(Window.partitionBy("curve").orderBy("part", "place")))
    windows = packed.join(numbers, ["curve", "part", "place"])
    payload = windows.select("curve", "number", "ids", "vectors", "centre", "radius")
    first, n_windows = payload.where("curve = 0").drop("curve"), numbers.where("curve = 0").count()
    queries = keyed.where(~F.isnan("floor"))

    sample = queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(MEASURED_QUERIES)
    reach = min(_reach(_against_all(sample, first, n_windows, k, dimension), windows), max(1, n_windows - 1))

    def around(asking: DataFrame, offsets: list[int]) -> DataFrame:
        beside = F.explode(F.array(*(F.col("number") + i for i in offsets))).alias("number")
        return _search(asking.select("curve", beside, *OWN).join(payload, ["curve", "number"]), k, dimension)

    asking = windows.where(F.size("own_ids") > 0).select("curve", "number", *OWN)
    found = stored(around(asking, [-1, 0, 1]), "candidates")
    if reach > 1:
        # Windows farther off hand back only what beats the best found so far.
        farther = around(_with_floors(asking, found, k), [i for i in range(-reach, reach + 1) if abs(i) > 1])
        found = stored(_ranked(found.unionByName(farther).drop("rank"), k), "candidates")
    if exact:
        least = found.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("least"))
        beaten = queries.join(least, "vec_id", "left").withColumn("floor", F.coalesce("least", "floor"))
        found = _against_all(beaten, first, n_windows, k, dimension)
    return found.select("query_id", "rank", "vec_id", "score")
