"""Quality rules: plain limits on repetition and length, and robust multivariate outliers.

Every text is measured once.  Texts that pass the plain limits are compared
with their own kind: for each language and source, the mean and covariance of
the transformed measures are estimated from the three quarters of the texts
that lie closest together.  Concentration steps (measure all distances, keep
the closest share, estimate again) lower the covariance determinant until it
settles, so junk does not shape the estimate.  A text far from its kind by
Mahalanobis distance is rejected.

Every group has an estimate of its own, drawn towards that of its language,
and a language's towards that of all texts: the fewer texts a group has, the
more.  So a small source of unusual style is its own kind, while a single odd
text in a small source is still compared with its language.

All estimates are grouped sums over all texts, so a group of any size spreads
over many tasks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.texts import per_value
from blotter.workspace import stored

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MEASURES = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
            "n_upper bigint, n_marks bigint")

#: Share of a group's texts that shapes its estimate, and the steps that settle it.
CLOSEST_SHARE = 0.75
STEPS = 4
#: The wider group's estimate counts as so many texts in a group's centre, and in its covariance and scale.
CENTRE_TEXTS = 10
SPREAD_TEXTS = 100
#: Spread that every measure has at least, so that a constant one does not reject all else.
LEAST_SPREAD = 0.03
#: Chance that a text of its group's normal distribution is rejected.
REJECTED_CHANCE = 1e-6
#: Distances are squares; the accuracy of their quantiles.
ACCURACY = 1_000


def measurer() -> Callable[[str | None], tuple[int, ...]]:
    """A function from a text to the values of MEASURES; a null text has none of anything."""

    def measure(text: str | None) -> tuple[int, ...]:
        text = text or ""
        # On bytes, split() cuts at ASCII white space only.
        words = text.encode().split()
        windows = list(zip(words, words[1:], words[2:]))
        counts = Counter(windows)
        repeated = 0
        if len(counts) < len(windows):
            covered = -1
            for i, window in enumerate(windows):
                if counts[window] > 1:
                    repeated += i + 2 - max(covered, i - 1)
                    covered = i + 2
        lines = [line for line in text.split("\n") if line.strip(SPACES)]
        return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
                len(lines) - len(set(lines)), repeated, sum(map(str.isupper, text)), text.count("!") + text.count("?"))

    return measure


def measures(text: Column) -> Column:
    return per_value(text, MEASURES, measurer)


def fails_limits() -> Column:
    """Whether a text has too few words or repeats most of them."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def _features() -> list[Column]:
    """The measures on scales where ordinary texts are roughly normal."""

    def share(count: str, of: str) -> Column:
        return F.col(count) / F.greatest(F.col(of), F.lit(1))

    # Square roots even out the spread of rare signs; repetition has limits of its own and weighs less.
    return [F.log1p("n_words") / 2, F.log(F.greatest(share("word_chars", "n_words"), F.lit(1))),
            F.sqrt(share("n_symbols", "word_chars")), F.sqrt(share("n_upper", "word_chars")),
            F.sqrt(share("n_marks", "word_chars")), share("n_repeat_words", "n_words") / 4, F.sqrt(share("n_dup_lines", "n_words"))]


SIZE = 7


def chi_square(share: float, freedom: int = SIZE) -> float:
    """Quantile of the chi-square distribution by the Wilson-Hilferty formula."""
    spread = 2 / (9 * freedom)
    return freedom * (1 - spread + NormalDist().inv_cdf(share) * spread ** 0.5) ** 3


def _distance() -> Column:
    """Squared Mahalanobis distance of ``x`` from the ``centre`` under the ``precision`` matrix of its row."""
    off = [F.col("x")[i] - F.col("centre")[i] for i in range(SIZE)]
    return sum((off[i] * off[j] * F.col("precision")[i * SIZE + j] * (1 if i == j else 2)
                for i in range(SIZE) for j in range(i, SIZE)), F.lit(0.0))


def _estimates(sums: DataFrame, wider: DataFrame | None = None) -> DataFrame:
    """Centre, covariance (``spread``) and precision matrix of each group from its count, sums and sums of products.

    With the estimates of the ``wider`` groups, each group's own is drawn
    towards that of its ``parent``.  The distance between the two centres adds
    to the covariance, as in the posterior of a normal distribution.
    """

    def estimate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for row in batch.itertuples(index=False):
                centre = np.array(row.first) / row.n
                spread = np.array(row.second).reshape(SIZE, SIZE) / row.n - np.outer(centre, centre)
                if row.wider_centre is not None:
                    off = np.array(row.wider_centre) - centre
                    weight = CENTRE_TEXTS / (CENTRE_TEXTS + row.n)
                    spread = (row.n * (spread + weight * np.outer(off, off))
                              + SPREAD_TEXTS * np.array(row.wider_spread).reshape(SIZE, SIZE)) / (row.n + SPREAD_TEXTS)
                    centre = centre + weight * off
                precision = np.linalg.inv(spread + LEAST_SPREAD ** 2 * np.eye(SIZE))
                rows.append((row.group, centre.tolist(), spread.ravel().tolist(), precision.ravel().tolist()))
            yield pd.DataFrame(rows, columns=["group", "centre", "spread", "precision"])

    if wider is None:
        none = F.lit(None).cast("array<double>")
        sums = sums.withColumns({"wider_centre": none, "wider_spread": none})
    else:
        sums = sums.join(wider.select(F.col("group").alias("parent"), F.col("centre").alias("wider_centre"),
                                      F.col("spread").alias("wider_spread")), "parent", "left")
    return sums.mapInPandas(estimate, "group string, centre array<double>, spread array<double>, precision array<double>")


def _group(by: Sequence[str]) -> Column:
    """Name of a row's group; groups by fewer columns never share a name with groups by more."""
    return F.to_json(F.struct(F.lit(len(by)).alias("n"), *(F.col(f"`{c}`").cast("string").alias(f"k{i}") for i, c in enumerate(by))))


def fit_groups(measured: DataFrame, by: Sequence[str]) -> DataFrame:
    """``kind``, ``centre``, ``precision`` and ``scale`` for every combination of the ``by`` columns.

    ``measured`` holds the columns of MEASURES; texts that fail the plain
    limits do not count.  Nulls in ``by`` form groups like other values.  The
    columns go from wide to narrow: each group's estimate is drawn towards
    that of the group without the last column.
    """
    kinds = F.array(*(_group(by[:i]) for i in range(len(by) + 1)))
    texts = stored(measured.where(~fails_limits()).select(kinds.alias("kinds"), F.array(*_features()).alias("x")), "quality-measures")
    # Every text counts in its own group and in all wider ones.
    texts = texts.select("kinds", "x", F.posexplode("kinds").alias("level", "group")).select(
        "group", F.get("kinds", F.col("level") - 1).alias("parent"), "x")
    quartiles = texts.groupBy("group", "parent").agg(F.count(F.lit(1)).alias("n"), *(
        F.percentile_approx(F.col("x")[i], [0.25, 0.5, 0.75], ACCURACY).alias(f"q{i}") for i in range(SIZE)))

    def product(i: int, j: int) -> Column:
        # The quartiles of a normal distribution lie 1.349 standard deviations apart.
        spread = (F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349
        return F.col("n") * (F.col(f"q{i}")[1] * F.col(f"q{j}")[1] + (spread * spread if i == j else F.lit(0.0)))

    model = stored(_estimates(quartiles.select(
        "group", "parent", "n", F.array(*(F.col("n") * F.col(f"q{i}")[1] for i in range(SIZE))).alias("first"),
        F.array(*(product(i, j) for i in range(SIZE) for j in range(SIZE))).alias("second"))), "quality-model")
    for _ in range(STEPS):
        limit = texts.join(model, "group").groupBy("group").agg(F.percentile_approx(_distance(), CLOSEST_SHARE, ACCURACY).alias("limit"))
        # Stored, so that Spark knows the size of this short list and sends it to the texts: the widest group holds all of them.
        limits = stored(model.join(limit, "group"), "quality-limits")
        sums = texts.join(limits, "group").where(_distance() <= F.col("limit")).groupBy("group", "parent").agg(
            F.count(F.lit(1)).alias("n"), F.array(*(F.sum(F.col("x")[i]) for i in range(SIZE))).alias("first"),
            F.array(*(F.sum(F.col("x")[min(i, j)] * F.col("x")[max(i, j)]) for i in range(SIZE) for j in range(SIZE))).alias("second"))
        model = stored(_estimates(sums, model), "quality-model")
    # The closest texts understate the spread: distances are scaled to have the median of a normal distribution.
    own = stored(texts.join(model, "group").groupBy("group", "parent").agg(
        F.count(F.lit(1)).alias("n"), (F.percentile_approx(_distance(), 0.5, ACCURACY) / chi_square(0.5)).alias("own")), "quality-scales")
    scales = own.select("group", F.col("own").alias("scale"))
    for _ in by:
        wider = scales.select(F.col("group").alias("parent"), F.col("scale").alias("wider"))
        drawn = (F.col("n") * F.col("own") + SPREAD_TEXTS * F.col("wider")) / (F.col("n") + SPREAD_TEXTS)
        scales = own.join(wider, "parent", "left").select("group", F.coalesce(drawn, "own").alias("scale"))
    return stored(model.join(scales, "group").select(
        F.col("group").alias("kind"), "centre", "precision", "scale"), "quality-model")


def judge(measured: DataFrame, model: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add ``base_failed``, ``distance`` and ``kept`` to measured rows, in place of columns of these names.

    A row whose group has no estimate (no text of it passed the plain limits)
    is judged by those limits alone.
    """
    added = ("base_failed", "distance", "kept")
    row = F.struct(*(F.col(f"`{c}`") for c in measured.columns if c not in added)).alias("row")
    rows = measured.select(row, _group(by).alias("kind"), F.array(*_features()).alias("x"), fails_limits().alias("base_failed"))
    distance = F.coalesce(_distance() / F.greatest("scale", F.lit(1.0)), F.lit(0.0))
    return rows.join(model, "kind", "left").select("row.*", "base_failed", distance.alias("distance")).withColumn(
        "kept", ~F.col("base_failed") & (F.col("distance") <= chi_square(1 - REJECTED_CHANCE)))


def good_documents(docs: DataFrame, text: str = "text", by: Sequence[str] = ("lang", "source")) -> DataFrame:
    """The documents that neither fail the plain limits nor lie far from their kind, with their columns.

    Null, empty and blank texts have too few words and go.  The documents are
    stored beside their measures, so that every text is measured once.
    """
    columns = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document")
    names = [f"by{i}" for i in range(len(by))]
    keys = [F.col(f"`{c}`").alias(name) for c, name in zip(by, names)]
    rows = stored(docs.select(columns, *keys, measures(F.col(f"`{text}`")).alias("m")).select("document", *names, "m.*"), "quality-texts")
    return judge(rows, fit_groups(rows, names), names).where("kept").select("document.*")
