"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

Each text becomes a 64-bit fingerprint: the majority vote, bit by bit, of the
hashes of its word shingles.  To find fingerprints that differ in at most k
bits, they are cut into k // 2 + 1 segments; two such fingerprints agree in
one segment up to a single bit.  A segment table is therefore probed with the
small Hamming ball around each segment value, and every match is verified on
the whole fingerprints.

A ball of radius one pairs an even-parity value only with odd-parity values,
so only even ones enumerate their neighbours and each pair is met once.
Equal fingerprints are merged before the search, so large groups of copies
cost one row.  Links, components and fingerprints stay distributed.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.operators.components import components
from blotter.llm.texts import per_value
from blotter.workspace import stored

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
BITS = 64


def fingerprinter(shingle_words: int = SHINGLE_WORDS) -> Callable[[str | None], tuple[int]]:
    """A function from a text to its fingerprint as a signed 64-bit integer."""

    def fingerprint(text: str | None) -> tuple[int]:
        # On bytes, lower() changes A-Z only and split() cuts at ASCII white space only.
        words = (text or "").encode().lower().split()
        if not words:
            return (0,)
        shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles], dtype="<u8")
        votes = np.zeros(BITS, dtype=np.int64)
        for i in range(0, len(hashes), 65_536):
            votes += np.unpackbits(hashes[i:i + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(
                axis=0, dtype=np.int64)
        return (int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<i8")[0]),)

    return fingerprint


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of each text; null, empty and blank texts have fingerprint zero."""
    return per_value(text, "bits bigint", lambda: fingerprinter(shingle_words))["bits"]


def close_pairs(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``a``, ``b`` of distinct fingerprints (column ``bits``) that differ in at most ``max_bits`` bits.

    A pair that agrees in several segments appears once for each.
    """
    n = max_bits // 2 + 1
    cuts = [BITS * i // n for i in range(n + 1)]

    def value(i: int) -> Column:
        return F.shiftrightunsigned("bits", cuts[i]).bitwiseAND(F.lit(np.uint64((1 << cuts[i + 1] - cuts[i]) - 1).view("i8").item()))

    def entry(i: int, flip: int = 0) -> Column:
        key = value(i).bitwiseXOR(F.lit(np.uint64(flip).view("i8").item()))
        return F.struct(F.lit(i).alias("segment"), key.alias("key"), F.lit(flip != 0).alias("flipped"),
                        (F.bit_count(value(i)) % 2 == 0).alias("even"))

    exact = [entry(i) for i in range(n)]
    flips = [entry(i, 1 << bit) for i in range(n) for bit in range(cuts[i + 1] - cuts[i])] if max_bits else []
    table = fingerprints.select(F.col("bits").alias("b"), F.inline(F.array(*exact))).select("b", "segment", "key")
    probes = (fingerprints.select(F.col("bits").alias("a"), F.inline(F.array(*exact, *flips)))
              .where(~F.col("flipped") | F.col("even")).select("a", "segment", "key", "flipped"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    same = (probes["segment"] == table["segment"]) & (probes["key"] == table["key"])
    return probes.join(table, same & near & (F.col("flipped") | (F.col("a") < F.col("b")))).select("a", "b")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", max_bits: int = MAX_BITS) -> DataFrame:
    """Add ``component_id`` to a table of ids and fingerprints (``bits``), in place of a column of that name.

    Documents belong together when a chain of fingerprints, each at most
    ``max_bits`` bits from the next, joins them.  ``component_id`` is the
    smallest id of the group, itself included; null ids count only when a
    group has no other.
    """
    prints = stored(docs.groupBy("bits").agg(F.min(doc_id).alias("least_id")), "fingerprints")
    groups = components(close_pairs(prints.select("bits"), max_bits))
    rooted = prints.join(groups, prints["bits"] == groups["node"], "left").select(
        "bits", "least_id", F.coalesce("root", "bits").alias("root"))
    named = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    return docs.drop("component_id").join(rooted.join(named, "root").select("bits", "component_id"), "bits")


def one_per_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS,
                  max_bits: int = MAX_BITS) -> DataFrame:
    """The documents with one row of each near-duplicate group: the one with the smallest id.

    Of rows that share that id one stays.  The columns are those of ``docs``.
    """
    row, columns = "near_duplicate_row", F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document")
    rows = stored(docs.select(columns, F.monotonically_increasing_id().alias(row),
                              fingerprint(F.col(text), shingle_words).alias("bits")), "documents")
    ids = rows.select(row, "bits", F.col("document").getField(doc_id).alias("id"))
    first = F.min(F.struct(F.col("id").isNull(), "id", row)).getField(row).alias(row)
    kept = near_duplicates(ids, row, max_bits).groupBy("component_id").agg(first)
    return rows.join(kept, row, "left_semi").select("document.*")
