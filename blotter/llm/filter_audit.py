"""How text filters overlap, and what each one removes in every order of applying them.

A document leaves at the first filter that it fails.  With one matrix of the
filters that each combination of failures holds, and one of the place of every
filter in every order, the step at which a combination leaves is the smallest
place among its failures: a matrix product with minimum for the sum and plus
for the product.  Scattering the counts of the combinations over these steps
answers every question about every order at once.

Spark counts the documents of each part and combination of failures; only
these few counts meet the orders, never the documents.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.texts import per_value
from blotter.workspace import stored

FILTERS = "ABCDE"
MIN_WORDS = 200
UPPER = bytes(range(ord("A"), ord("Z") + 1))
#: The second and later bytes of characters beyond ASCII.
CONTINUED = bytes(range(0x80, 0xC0))
SYMBOLS = b"#$%&*|"

WEIGHTS = ("docs", "good", "toxic")
AUDIT = ("part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, "
         "unique_fails bigint, good_lost bigint, toxic_lost bigint, shapley bigint")


def text_failures(text: Column) -> Column:
    """Bits of the failed filters of one text, 1 for A to 8 for D; a null text counts as empty.

    A: under 200 words.  B: under half of the words are distinct.  C: over 3%
    of the characters are capitals A-Z.  D: a symbol of ``#$%&*|`` occurs.
    """

    def judge(raw: bytes | None) -> tuple[int]:
        raw = raw or b""
        words = raw.split()  # of bytes, at the six ASCII spaces only
        n_chars = len(raw.translate(None, CONTINUED))
        n_upper = len(raw) - len(raw.translate(None, UPPER))
        failed = (len(words) < MIN_WORDS, 100 * len(set(words)) < 50 * len(words), 100 * n_upper > 3 * n_chars,
                  len(raw.translate(None, SYMBOLS)) < len(raw))
        return (sum(1 << i for i, fails in enumerate(failed) if fails),)

    return per_value(text.cast("binary"), "bits int", lambda: judge)["bits"]


def failed_filters(docs: DataFrame, key: str = "doc_id", text: str = "text", part: str = "lang") -> DataFrame:
    """``key``, ``part`` and the ``bits`` of all failed filters of every document.

    Filter E (16) fails a text that a document of a smaller key holds too,
    wherever in the table; null and empty texts are the same text, and rows
    that repeat a key and its text are not copies of each other.  A null part
    is the empty one.
    """
    judged = stored(docs.select(
        F.col(key).alias("key"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        F.sha2(F.coalesce(F.col(text), F.lit("")), 256).alias("digest"), text_failures(F.col(text)).alias("bits")), "judged-texts")
    # Joined by key, so that the copies of one text never meet in one task.
    first = judged.groupBy("digest").agg(F.min("key").alias("key")).withColumn("is_first", F.lit(True))
    copied = F.when(F.col("is_first").isNull() & F.col("key").isNotNull(), 1 << FILTERS.index("E")).otherwise(0)
    return judged.join(first, ["key", "digest"], "left").select(F.col("key").alias(key), "part", (F.col("bits") + copied).alias("bits"))


def removal_steps(orders: np.ndarray, fails: np.ndarray) -> np.ndarray:
    """Step, from 0, at which each combination of failures leaves in each order; the number of filters if it stays.

    ``orders`` holds the filters of each order, ``fails`` which filters each
    combination fails.
    """
    n = orders.shape[1]
    places = np.argsort(orders, axis=1)
    return np.where(fails[:, None, :], places[None, :, :], n).min(axis=2)


def _audit_part(filters: str) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def audit(counts: pd.DataFrame) -> pd.DataFrame:
        n = len(filters)
        orders = np.array(list(permutations(range(n))))
        fails = (counts["bits"].to_numpy()[:, None] >> np.arange(n) & 1).astype(bool)
        steps = removal_steps(orders, fails)
        weights = counts[list(WEIGHTS)].to_numpy()
        removed = np.zeros((len(orders), n + 1, len(WEIGHTS)), np.int64)
        np.add.at(removed, (np.arange(len(orders))[None, :], steps), weights[:, None, :])
        docs, good, toxic = (removed[:, :n, i] for i in range(len(WEIGHTS)))
        failing = (fails * weights[:, :1]).sum(axis=0)
        unique = (fails * weights[:, :1])[fails.sum(axis=1) == 1].sum(axis=0)
        shared = np.bincount(orders.ravel(), weights=docs.ravel(), minlength=n).astype(np.int64)
        return pd.DataFrame({
            "part": counts["part"].iloc[0],
            "filter_order": np.repeat(["".join(filters[f] for f in order) for order in orders], n),
            "step": np.tile(np.arange(1, n + 1), len(orders)),
            "kept": (weights[:, 0].sum() - docs.cumsum(axis=1)).ravel(),
            "removed": docs.ravel(),
            "redundant": (failing[orders] - docs).ravel(),
            "unique_fails": unique[orders].ravel(),
            "good_lost": good.ravel(),
            "toxic_lost": toxic.ravel(),
            "shapley": shared[orders].ravel(),
        })
    return audit


def audit_orders(failed: DataFrame, labels: DataFrame, key: str = "doc_id", filters: Sequence[str] = FILTERS) -> DataFrame:
    """One row per part, order of the filters and step: what the filter at that step removes there.

    ``failed`` is the result of ``failed_filters``; ``labels`` says by ``key``
    which documents have ``quality`` 1 and ``toxic`` 1 (documents without a
    label have neither).  ``kept`` documents are left after the step;
    ``redundant`` ones fail its filter but left earlier; ``unique_fails`` fail
    no other filter; ``shapley`` adds up what the filter removes over all
    orders.  The number of orders grows as the factorial of the number of
    filters; no documents give no rows.
    """
    known = labels.groupBy(key).agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                    F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    counts = failed.join(known, key, "left").groupBy("part", "bits").agg(
        F.count(F.lit(1)).alias("docs"), *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in WEIGHTS[1:]))
    return counts.groupBy("part").applyInPandas(_audit_part("".join(filters)), AUDIT)
