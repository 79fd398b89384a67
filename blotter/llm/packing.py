"""Pack tokenised documents into training windows of near-equal length.

Documents are encoded and closed with an end token.  Stretches that fill a
whole window are cut off as windows of their own; the rests, each with a short
end piece cut off, are dealt into windows by Karmarkar-Karp differencing: partial
partitions are merged so that the fullest window of one meets the emptiest
window of the other, always taking the two partitions with the largest
imbalance.  When the fullest window would exceed the capacity, the rests are
dealt anew into one window more.

Each task packs its own documents in groups of bounded size, so nothing is
shuffled, memory stays bounded and a lost task repeats the same packing.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.texts import slices
from blotter.llm.vocabulary import SPLIT_PATTERN

WINDOW_TOKENS = 2048
#: Each rest is cut once, so that it ends in a piece shorter than this; these fine pieces even the windows out.
FINE_TOKENS = 128
#: Windows that are balanced together.
GROUP_WINDOWS = 256
#: Differencing holds one entry per rest and window; many tiny documents are balanced sooner, so that it stays below this.
GROUP_ENTRIES = 1 << 21
#: Pieces handed back at once; each carries up to a whole window of ids.
RESULT_PIECES = 1_000
END_TOKEN = 1

PIECES = "start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


def difference(sizes: np.ndarray, windows: int) -> tuple[np.ndarray, np.ndarray]:
    """Deal items into ``windows`` groups of near-equal total by multiway differencing.

    Returns the window of each item and the total of each window.
    """
    # A partition holds one total per window, in falling order, and the pile of items behind each.
    heap = []
    for item, size in enumerate(sizes.tolist()):
        piles, total = np.full(windows, -1), np.zeros(windows, dtype=np.int64)
        piles[0], total[0] = item, size
        heap.append((int(total[-1] - total[0]), item, total, piles))
    heapq.heapify(heap)
    joins: list[tuple[np.ndarray, np.ndarray]] = []
    piles_made = len(sizes)
    while len(heap) > 1:
        (_, at, total, piles), (_, _, other, more) = heapq.heappop(heap), heapq.heappop(heap)
        total, more = total + other[::-1], more[::-1]
        both = np.flatnonzero((piles >= 0) & (more >= 0))
        joins.append((piles[both], more[both]))
        piles = np.maximum(piles, more)
        piles[both] = np.arange(piles_made, piles_made + len(both))
        piles_made += len(both)
        falling = np.argsort(-total, kind="stable")
        total, piles = total[falling], piles[falling]
        heapq.heappush(heap, (int(total[-1] - total[0]), at, total, piles))
    _, _, total, piles = heap[0]
    window_of = np.empty(piles_made, dtype=np.int64)
    window_of[piles[piles >= 0]] = np.flatnonzero(piles >= 0)
    for one, other in reversed(joins):
        piles_made -= len(one)
        window_of[one] = window_of[other] = window_of[piles_made:piles_made + len(one)]
    return window_of[:len(sizes)], total


def deal(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The window of each item when dealt into near-equal windows, one more until none exceeds ``capacity``."""
    windows = -(-int(sizes.sum()) // capacity)
    while True:
        window_of, totals = difference(sizes, windows)
        if totals[0] <= capacity:
            return window_of
        windows += 1


def pack(docs: DataFrame, ranks: dict[bytes, int], doc_id: str = "doc_id", text: str = "text",
         window: int = WINDOW_TOKENS, end_token: int = END_TOKEN) -> DataFrame:
    """One row per piece: where it lies in its document (``start``, ``length`` of ``doc_tokens``) and in
    its window (``sequence_id``, ``offset``), with its packed token ``ids`` (little-endian, 32 bits).

    A null or empty text is a document of just the end token.  Every token lies in exactly one piece.
    """
    source = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    schema = f"doc_id {source.schema['doc_id'].dataType.simpleString()}, {PIECES}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        encoding = tiktoken.Encoding("packing", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        sequence = TaskContext.get().partitionId() << 33
        pieces: list[tuple] = []
        rests: list[tuple] = []
        waiting = 0

        def written() -> pa.RecordBatch:
            columns = list(zip(*pieces))
            pieces.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[0], type=id_type), *(pa.array(c, type=pa.int64()) for c in columns[1:6]),
                 pa.array(columns[6], type=pa.binary())],
                names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

        def balance(sequence: int) -> int:
            window_of = deal(np.array([rest[2] for rest in rests]), window)
            filled = [0] * (int(window_of.max()) + 1)
            for (doc, start, length, total, ids), at in zip(rests, window_of.tolist()):
                pieces.append((doc, start, length, total, sequence + at, filled[at], ids))
                filled[at] += length
            rests.clear()
            return sequence + len(filled)

        for batch in batches:
            id_type = batch.schema.field("doc_id").type
            texts = chain.from_iterable(slices(batch.column("text")))
            for doc, content in zip(batch.column("doc_id").to_pylist(), texts):
                ids = np.array([*encoding.encode_ordinary(content), end_token], dtype="<u4")
                total, full = len(ids), len(ids) // window * window
                for start in range(0, full, window):
                    pieces.append((doc, start, window, total, sequence, 0, ids[start:start + window].tobytes()))
                    sequence += 1
                for start, end in ((full, total - (total - full) % FINE_TOKENS), (total - (total - full) % FINE_TOKENS, total)):
                    if start < end:
                        rests.append((doc, start, end - start, total, ids[start:end].tobytes()))
                waiting += total - full
                if waiting >= GROUP_WINDOWS * window or len(rests) * (waiting // window + 1) >= GROUP_ENTRIES:
                    sequence, waiting = balance(sequence), 0
                if len(pieces) >= RESULT_PIECES:
                    yield written()
        if rests:
            balance(sequence)
        if pieces:
            yield written()

    return source.mapInArrow(run, schema)
