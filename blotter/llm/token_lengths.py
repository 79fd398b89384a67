"""Exact histogram of encoded document lengths, with the totals for every context limit.

One pass encodes the documents and counts them by length.  Everything asked
about token counts follows from that small table: sums over its longer
lengths give, for each context limit, how many documents a limit cuts, the
tokens kept when documents are truncated there, and the quantile it marks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.texts import per_value
from blotter.llm.vocabulary import SPLIT_PATTERN
from blotter.workspace import stored

#: Lengths are summed within blocks of this many tokens first, so no task sees all lengths.
BLOCK_TOKENS = 1024


def token_count(text: Column, ranks: dict[bytes, int]) -> Column:
    """Struct with the number ``n`` of tokens of each text; a null text has none."""

    def prepare() -> Callable[[str | None], tuple[int]]:
        import tiktoken

        encoding = tiktoken.Encoding("lengths", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        return lambda text: (len(encoding.encode_ordinary(text or "")),)

    return per_value(text, "n bigint", prepare)


def length_histogram(docs: DataFrame, ranks: dict[bytes, int], text: str = "text") -> DataFrame:
    """Documents by encoded length: ``length`` and ``n_docs``."""
    lengths = docs.select(token_count(F.col(text), ranks)["n"].alias("length"))
    return lengths.groupBy("length").agg(F.count(F.lit(1)).alias("n_docs"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """What each length means as a context limit; one row per length that occurs.

    ``n_longer`` documents are cut by the limit, ``kept_tokens`` remain of
    ``total_tokens`` when every document is truncated there, and
    ``share_within`` is the share of documents that fit, so the first row with
    at least q is the q-quantile.  Between two lengths the kept tokens grow by
    the number of longer documents per token.  An empty histogram gives no rows.
    """
    sums = stored(histogram, "lengths").withColumns({
        "block": F.floor(F.col("length") / BLOCK_TOKENS), "n_tokens": F.col("length") * F.col("n_docs")})
    blocks = sums.groupBy("block").agg(F.sum("n_docs").alias("block_docs"), F.sum("n_tokens").alias("block_tokens"))
    longer = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    blocks = blocks.select("block", *(
        column for of in ("docs", "tokens") for column in (
            F.coalesce(F.sum(f"block_{of}").over(longer), F.lit(0)).alias(f"after_{of}"),
            F.sum(f"block_{of}").over(every).alias(f"total_{of}"))))
    within = Window.partitionBy("block").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    suffix = {of: F.col(f"after_{of}") + F.coalesce(F.sum(f"n_{of}").over(within), F.lit(0)) for of in ("docs", "tokens")}
    table = sums.join(blocks, "block").withColumns({"n_longer": suffix["docs"], "longer_tokens": suffix["tokens"]})
    return table.select(
        "length", "n_docs", "n_longer",
        (F.col("total_tokens") - F.col("longer_tokens") + F.col("length") * F.col("n_longer")).alias("kept_tokens"),
        "total_tokens", (1 - F.col("n_longer") / F.col("total_docs")).alias("share_within"))
