"""Secrets in texts: assignments and keys of fixed form, and other strings that look drawn at random.

Passwords behind their usual names, access keys and long hexadecimal strings
are found by their form.  Their values are labelled samples of random strings;
all other words are samples of ordinary ones.  A Markov model of each kind says
how likely one character follows another, and a string is a secret too where
the logarithms of these chances, summed over its characters, speak clearly for
the random model.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.texts import per_value, slices

#: Kinds in the order in which spans with the same start are listed; the last is found by the models.
KINDS = ("assign", "access", "hex", "random")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ASSIGN_HINTS = ("passw", "secret", "token", "api")
MIN_ASSIGNED = 6
# Each of these takes the rest of its run, so a run that is too short as a whole holds no match.
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

#: Characters of identifiers and encoded keys; the models know these and the end of a string.
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
EDGE = len(ALPHABET)
SIZE = EDGE + 1
CODES = np.full(128, EDGE, np.int64)
CODES[np.frombuffer(ALPHABET.encode(), np.uint8)] = np.arange(EDGE)

WORD = re.compile(r"[A-Za-z0-9+/_=-]{4,}")
#: Shorter strings say too little about how they came to be.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
#: Weight of the general frequency of a character against its counts behind another.
PRIOR_COUNT = 20.0
#: Least log-likelihood ratio of a secret: about 20,000 ordinary strings are expected for each random one.
MIN_RATIO = 10.0


def _well_formed(text: str) -> Iterator[tuple[int, int, int, int]]:
    """Start, kind number and end of every secret that its form proves, and where its value starts."""
    lowered = text.lower()
    if any(hint in lowered for hint in ASSIGN_HINTS):
        yield from ((m.start(), 0, m.end(), m.start(2)) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGNED)
    yield from ((m.start(), 1, m.end(), m.start()) for m in ACCESS.finditer(text))
    yield from ((m.start(), 2, m.end(), m.start()) for m in HEX.finditer(text))


def _outside(pattern: re.Pattern, text: str, taken: list[tuple[int, int]]) -> Iterator[re.Match]:
    """Matches of ``pattern`` that touch none of the ``taken`` places, which are in order."""
    at = 0
    for m in pattern.finditer(text):
        while at < len(taken) and taken[at][1] <= m.start():
            at += 1
        if at == len(taken) or taken[at][0] >= m.end():
            yield m


def _merged(places: Iterator[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(places):
        if merged and start < merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def labelled_strings(docs: DataFrame, text: str = "text") -> DataFrame:
    """``value`` and ``is_random`` of every different string in the texts: values of well-formed secrets, and other words.

    Copies of a string count once, so repeated texts do not outweigh others.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = set()
            for texts in slices(batch.column(0)):
                for one in filter(None, texts):
                    secrets = list(_well_formed(one))
                    found.update((one[value:end], True) for _, _, end, value in secrets)
                    if secrets:
                        taken = _merged((start, end) for start, _, end, _ in secrets)
                        found.update((m[0], False) for m in _outside(WORD, one, taken))
                    else:
                        found.update((word, False) for word in WORD.findall(one))
            values, random = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(values, pa.string()), pa.array(random, pa.bool_())], names=["value", "is_random"])

    return docs.select(F.col(text).cast("string")).mapInArrow(find, "value string, is_random boolean").distinct()


def _codes(value: str) -> np.ndarray:
    raw = np.frombuffer(value.encode("ascii", "replace"), np.uint8)
    return np.concatenate([[EDGE], CODES[raw], [EDGE]])


def log_ratios(strings: DataFrame) -> np.ndarray:
    """Matrix of log-likelihood ratios, random against ordinary, for each character and the one before it.

    ``strings`` are labelled samples: ``value`` and ``is_random``.  Every
    sample counts; the driver receives only the counts of character pairs.
    Half of the random model is an even choice among all characters, since
    unseen secrets may use others than the samples; without samples the rest
    is even too.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(2 * SIZE * SIZE, np.int64)
        for batch in batches:
            for side in (0, 1):
                chosen = batch.column(0).filter(pc.equal(batch.column(1), bool(side)))
                for values in slices(chosen):
                    # One edge between two strings ends the first and starts the second.
                    chain = _codes("\x00".join(v for v in values if v))
                    pairs = chain[:-1] * SIZE + chain[1:]
                    total += np.bincount(side * SIZE * SIZE + pairs, minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["pair", "n"])

    counts = np.zeros(2 * SIZE * SIZE)
    pairs = strings.select("value", "is_random").mapInArrow(count, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
    for row in pairs.collect():
        counts[row.pair] = row.n
    chances = []
    for table in counts.reshape(2, SIZE, SIZE):
        general = (table.sum(axis=0) + 1) / (table.sum() + SIZE)
        chances.append((table + PRIOR_COUNT * general) / (table.sum(axis=1, keepdims=True) + PRIOR_COUNT))
    ordinary, random = chances
    return np.log((random + 1 / SIZE) / 2) - np.log(ordinary)


def learn_secrets(docs: DataFrame, text: str = "text") -> np.ndarray:
    """The log-likelihood ratios that the strings of all texts teach."""
    return log_ratios(labelled_strings(docs, text))


def likelihood_ratio(value: str, ratios: np.ndarray) -> float:
    """How much more likely, as a logarithm, ``value`` is a random string than an ordinary one."""
    codes = _codes(value)
    return float(ratios[codes[:-1], codes[1:]].sum())


def find_secrets(text: Column, ratios: np.ndarray) -> Column:
    """Array of the secrets of one text in order: ``kind``, ``start`` and ``end`` in characters.

    Secrets of a fixed form may overlap each other; strings of the kind
    ``random`` lie outside them.  A null or empty text has none.
    """

    def find(text: str | None) -> tuple[list]:
        if not text:
            return ([],)
        spans = sorted((start, kind, end) for start, kind, end, _ in _well_formed(text))
        taken = _merged((start, end) for start, _, end in spans)
        drawn = [(m.start(), KINDS.index("random"), m.end()) for m in _outside(CANDIDATE, text, taken)
                 if likelihood_ratio(m[0], ratios) >= MIN_RATIO]
        return ([{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in sorted(spans + drawn)],)

    def prepare() -> Callable[[str | None], tuple[list]]:
        return find

    return per_value(text, "found array<struct<kind:string,start:int,end:int>>", prepare)["found"]
