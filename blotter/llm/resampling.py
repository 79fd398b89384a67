"""Draw documents that resemble a target text collection, by importance resampling.

The runs of one and two words of a text are hashed into buckets.  A bucket's
gain says how much more common its runs are in the target than in the corpus;
a document weighs as much as its runs gain on average.  Adding seeded Gumbel
noise to the weights and keeping the highest scores draws without replacement
in proportion to the weights, and every run with the same seed draws the same
documents.

Texts stay Arrow columns: Arrow splits them into words and numbers these, two
neighbouring numbers name a pair, and each pair that a slice of texts holds is
hashed once however often it occurs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.operators.ranking import running_sum_before
from blotter.workspace import stored

#: Everything in ASCII but digits and letters separates words; other characters belong to them.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BUCKETS = 10_000
#: Texts whose words are numbered together; bounds what a task holds besides its input batch.
SLICE_ROWS = 500


def _bucket_runs(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The number of words of each text, and the text and bucket of every run of one or two words."""
    split = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), SEPARATORS)
    words, row = pc.list_flatten(split), pc.list_parent_indices(split)
    filled = pc.not_equal(words, "")
    row = row.filter(filled).to_numpy()
    coded = words.filter(filled).dictionary_encode()
    word, names = coded.indices.to_numpy().astype(np.int64), coded.dictionary.cast(pa.binary()).to_pylist()
    together = row[1:] == row[:-1]
    pairs = pa.array((word[:-1] * len(names) + word[1:])[together]).dictionary_encode()
    first, second = np.divmod(pairs.dictionary.to_numpy(), max(len(names), 1))
    # A pair's checksum goes on from that of its first word and the space.
    opened = [crc32(name + b" ") for name in names]
    word_hash = np.fromiter(map(crc32, names), np.int64, len(names))
    pair_hash = np.fromiter((crc32(names[b], opened[a]) for a, b in zip(first.tolist(), second.tolist())), np.int64, len(first))
    found = np.concatenate([word_hash[word], pair_hash[pairs.indices.to_numpy()]]) % buckets
    return np.bincount(row, minlength=len(texts)), np.concatenate([row, row[1:][together]]), found


def _slices(texts: pa.Array) -> Iterator[pa.Array]:
    for start in range(0, len(texts), SLICE_ROWS):
        yield texts.slice(start, SLICE_ROWS)


def bucket_counts(docs: DataFrame, text: str = "text", buckets: int = BUCKETS) -> DataFrame:
    """``bucket`` and ``n``: how many word runs of all texts fall into each bucket that has any.

    Null and empty texts have no runs; repeated rows count each time.  A task
    hands on at most one row per bucket.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for texts in _slices(batch.column(0)):
                total += np.bincount(_bucket_runs(texts, buckets)[2], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    parts = docs.select(F.col(text).cast("string")).mapInArrow(count, "bucket bigint, n bigint")
    return parts.groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(corpus: DataFrame, target: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Gain of each bucket in thousandths, from the ``bucket_counts`` of the corpus and the target.

    The driver receives one number per bucket.  An empty corpus or target
    counts every bucket as equally common.
    """
    counts = np.zeros((2, buckets))
    for side, table in enumerate((corpus, target)):
        for row in table.collect():
            counts[side, row.bucket] = row.n
    (s, t), (all_s, all_t) = counts, counts.sum(axis=1)
    odds = (t + 1) * (all_s + buckets) / ((s + 1) * (all_t + buckets))
    return np.array([math.floor(1000 * math.log(x)) for x in odds.tolist()], np.int64)


def weigh(text: Column, gains: np.ndarray) -> Column:
    """Struct of ``n_words``, ``n_features`` (its runs of one or two words) and ``weight``, their mean gain rounded down.

    A text without words weighs 0.
    """
    schema = pa.struct([("n_words", pa.int64()), ("n_features", pa.int64()), ("weight", pa.int64())])

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            done = []
            for texts in _slices(batch):
                n_words, row, bucket = _bucket_runs(texts, len(gains))
                n = np.bincount(row, minlength=len(texts))
                total = np.bincount(row, weights=gains[bucket], minlength=len(texts)).astype(np.int64)
                done.append(pa.StructArray.from_arrays(
                    [pa.array(n_words), pa.array(n), pa.array(total // np.maximum(n, 1))], fields=list(schema)))
            yield pa.concat_arrays(done) if done else pa.array([], schema)

    weighed = F.arrow_udf(apply, "n_words bigint, n_features bigint, weight bigint")
    return weighed.asNondeterministic()(text.cast("string"))


def _noise(key: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, from a hash of the seed and the key."""
    h = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    return F.floor(-1000 * F.log(-F.log((h.cast("double") + 0.5) / 4294967296.0)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7,
             key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's ``n_features``, ``weight``, ``score`` and, if drawn, its ``rank`` from 1.

    ``percent`` of the documents with at least ``min_words`` words are drawn,
    rounded down: those of the highest scores, ties to the smaller ``key``.
    The result holds only these columns and ``key``; null texts have no words,
    and repeated rows take part each on its own.
    """
    gains = bucket_gains(bucket_counts(docs, text), bucket_counts(target, text))
    weighed = docs.select(F.col(key), weigh(F.col(text), gains).alias("w")).select(key, "w.*")
    scored = stored(weighed.withColumn("score", F.col("weight") + _noise(F.col(key), seed)), "resampling-scores")
    able = scored.where(F.col("n_words") >= min_words)
    drawn = able.count() * percent // 100
    place = running_sum_before(able, [], [F.col("score").desc(), F.col(key)], F.lit(1).cast("bigint"), "before")
    ranked = place.withColumn("rank", F.when(F.col("before") < drawn, F.col("before") + 1)).drop("before")
    rest = scored.where(F.col("n_words") < min_words).withColumn("rank", F.lit(None).cast("bigint"))
    return ranked.unionByName(rest).select(key, "n_features", "weight", "score", "rank")
