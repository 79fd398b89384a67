"""Token operators against the tokenizer libraries; every text here is made up for the test."""

import os
import struct

import pytest
import tiktoken
import tokenizers
from pyspark.sql import functions as F

from blotter.llm import byte_bpe, packing, token_lengths
from blotter.llm.vocabulary import SPLIT_PATTERN, read_ranks, vocabulary_path

TEXTS = [None, "", " ", "Hello,  world!\n\n x", "naïve café ÄÖÜ 漢字 🙂", "a" * 5000, "\x00\x1c\x1f \u00a0\u2003 end ", "it's 12345 <|endoftext|>",
         "Hello,  world!\n\n x", "word " * 3000]
DOCS = "doc_id bigint, text string, tokens string"


def docs(spark, texts=TEXTS):
    return spark.createDataFrame([(i if i else None, t, "clash") for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(vocabulary_path("byte_bpe_50k.tiktoken"))


def test_byte_bpe_equals_the_ranks_and_round_trips(spark):
    multi = read_ranks(vocabulary_path("byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=multi, special_tokens={})
    model = byte_bpe.serialise_model(multi)
    coded = docs(spark).select("text", byte_bpe.encode(F.col("text"), model).alias("c"))
    for row in coded.select("text", "c.*", byte_bpe.decode(F.col("c.ids"), model)["bytes"].alias("back")).collect():
        ids = library.encode_ordinary(row.text or "")
        assert (row.n_tokens, bytes(row.ids)) == (len(ids), struct.pack(f"<{len(ids)}I", *ids))
        assert bytes(row.back) == (row.text or "").encode()


def test_packing_keeps_every_token_once_in_full_windows(spark, ranks):
    library = tokenizers.Tokenizer.from_file(os.path.join(os.path.dirname(vocabulary_path("x")), "byte_bpe_50k.json"))
    library.encode_special_tokens = True
    pieces = packing.pack(docs(spark), ranks, window=512).collect()
    found, windows = {}, {}
    for p in sorted(pieces, key=lambda p: p.start):
        found.setdefault((p.doc_id, p.doc_tokens), []).append(bytes(p.ids))
        windows.setdefault(p.sequence_id, []).append((p.offset, p.length))
    want = sorted(struct.pack(f"<{len(ids) + 1}I", *ids, 1) for ids in (
        library.encode(t or "", add_special_tokens=False).ids for t in TEXTS))
    assert sorted(b"".join(parts) for parts in found.values()) == want
    for parts in windows.values():
        parts.sort()
        assert [offset for offset, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= 512


def test_differencing_adds_a_window_only_when_one_overflows():
    import numpy as np

    assert sorted(np.bincount(packing.deal(np.array([8, 7, 6, 5, 4]), 16), weights=[8, 7, 6, 5, 4])) == [14, 16]
    assert len(set(packing.deal(np.array([6, 6, 6]), 10).tolist())) == 3


def test_many_empty_documents_are_packed_in_small_groups(spark, ranks, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_ENTRIES", 64)
    pieces = packing.pack(spark.range(500).selectExpr("id AS doc_id", "'' AS text").coalesce(1), ranks, window=16).collect()
    assert sorted(p.doc_id for p in pieces) == list(range(500))
    assert len({p.sequence_id for p in pieces}) <= 40 and max(p.offset for p in pieces) < 16


def test_length_table_answers_every_context_limit(spark, ranks):
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    lengths = [len(library.encode_ordinary(t or "")) for t in TEXTS]
    rows = token_lengths.context_limits(token_lengths.length_histogram(docs(spark), ranks)).collect()
    assert sorted(r.length for r in rows) == sorted(set(lengths))
    for r in rows:
        assert r.n_docs == lengths.count(r.length) and r.n_longer == sum(n > r.length for n in lengths)
        assert r.kept_tokens == sum(min(n, r.length) for n in lengths) and r.total_tokens == sum(lengths)


def test_empty_tables_give_no_rows(spark, ranks):
    none = docs(spark).limit(0)
    assert packing.pack(none, ranks).count() == 0
    assert token_lengths.context_limits(token_lengths.length_histogram(none, ranks)).count() == 0
