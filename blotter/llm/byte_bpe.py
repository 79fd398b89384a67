"""Byte-level BPE encoding and decoding with a sentencepiece model built from a rank file.

The model is serialised directly from the vocabulary: every token becomes a
piece of byte-mapped characters whose score is its negative rank, with
identity normalisation, so sentencepiece merges the same pairs in the same
order as the ranks demand.  Texts are split into pre-tokens first and each
pre-token is encoded by itself; decoding maps pieces back to bytes.

Token ids travel as binary little-endian unsigned 32-bit integers, the layout
of training files.  A null text counts as empty and encodes to no ids.
"""

from __future__ import annotations

import struct
from collections.abc import Callable

import numpy as np
import regex
import sentencepiece
from pyspark.sql import Column

from blotter.llm.texts import per_value
from blotter.llm.vocabulary import SPLIT_PATTERN

#: Byte b is written as the character FIRST_CHAR + b: letters that no normalisation touches.
FIRST_CHAR = 0x100
CHAR_OF_BYTE = {b: FIRST_CHAR + b for b in range(256)}
BYTE_OF_CHAR = {FIRST_CHAR + b: b for b in range(256)}

#: Pre-tokens whose ids a task remembers before it starts afresh; bounds its memory.
CACHE_SIZE = 150_000

UNKNOWN_PIECE = 2
BPE_MODEL = 2


def _varint(value: int) -> bytes:
    value &= (1 << 64) - 1
    out = bytearray()
    while value > 127:
        out.append(value & 127 | 128)
        value >>= 7
    return bytes(out) + bytes([value])


def _number(field: int, value: int) -> bytes:
    return _varint(field << 3) + _varint(value)


def _message(field: int, body: bytes) -> bytes:
    return _varint(field << 3 | 2) + _varint(len(body)) + body


def mapped(token: bytes) -> str:
    """The bytes of a token as byte-mapped characters."""
    return token.decode("latin-1").translate(CHAR_OF_BYTE)


def serialise_model(ranks: dict[bytes, int]) -> bytes:
    """A sentencepiece BPE model whose piece ids are the ranks of ``ranks`` (0 upwards, without gaps)."""
    tokens = sorted(ranks, key=ranks.get)
    if [ranks[t] for t in tokens] != list(range(len(tokens))):
        raise ValueError("the ranks must be 0, 1, 2 and so on without gaps")
    pieces = [_message(1, _message(1, mapped(t).encode()) + b"\x15" + struct.pack("<f", -rank))
              for rank, t in enumerate(tokens)]
    unknown = _message(1, _message(1, b"<unk>") + b"\x15" + struct.pack("<f", 0.0) + _number(3, UNKNOWN_PIECE))
    trainer = _message(2, _number(3, BPE_MODEL) + _number(4, len(tokens) + 1) + _number(40, len(tokens))
                       + _number(41, -1) + _number(42, -1) + _number(43, -1))
    normaliser = _message(3, _message(1, b"identity") + _number(3, 0) + _number(4, 0) + _number(5, 0))
    return b"".join(pieces) + unknown + trainer + normaliser


def _processor(model: bytes) -> tuple[sentencepiece.SentencePieceProcessor, list[bytes]]:
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = [processor.id_to_piece(i) for i in range(processor.get_piece_size() - 1)]
    return processor, [p.translate(BYTE_OF_CHAR).encode("latin-1") for p in pieces]


def encoder(model: bytes, pattern: str = SPLIT_PATTERN) -> Callable[[str | None], tuple[int, bytes]]:
    """A function from a text to its number of tokens and their packed ids."""
    processor, tokens = _processor(model)
    # The vocabulary's pattern means Unicode white space, without the separators that \s adds in Python.
    spaces = pattern.replace(r"[^\s", r"[^\p{White_Space}").replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}")
    split = regex.compile(spaces).findall
    # A pre-token that is itself a token is never merged from smaller pieces.
    whole = {t: struct.pack("<I", i) for i, t in enumerate(tokens)}
    known: dict[str, bytes] = {}

    def encode(text: str | None) -> tuple[int, bytes]:
        words = split(text or "")
        new = set(words).difference(known)
        if new:
            if len(known) > CACHE_SIZE:
                known.clear()
                new = set(words)
            merge = []
            for word in new:
                token = word.encode()
                if token in whole:
                    known[word] = whole[token]
                else:
                    merge.append((word, mapped(token)))
            for (word, _), ids in zip(merge, processor.encode([m for _, m in merge], num_threads=1)):
                known[word] = struct.pack(f"<{len(ids)}I", *ids)
        packed = b"".join(map(known.__getitem__, words))
        return len(packed) // 4, packed

    return encode


def encode(text: Column, model: bytes) -> Column:
    """Struct of ``n_tokens`` and packed ``ids`` for every text."""
    return per_value(text, "n_tokens bigint, ids binary", lambda: encoder(model))


def decode(ids: Column, model: bytes) -> Column:
    """Struct with the decoded ``bytes`` of packed ids; null ids decode to no bytes."""

    def prepare() -> Callable[[bytes | None], tuple[bytes]]:
        _, tokens = _processor(model)
        return lambda packed: (b"".join(map(tokens.__getitem__, np.frombuffer(packed or b"", "<u4").tolist())),)

    return per_value(ids, "bytes binary", prepare)
