"""Corpus jobs over a dataset folder: each reads its whole table and returns its operator's full result."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import (
    byte_bpe,
    curve_search,
    filter_audit,
    language,
    outliers,
    packing,
    private_data,
    resampling,
    secret_scan,
    simhash,
    token_lengths,
    url_templates,
)
from blotter.llm.vocabulary import read_ranks, vocabulary_path
from blotter.sources.tables import read_table

#: Documents whose id falls in this fold (crc32 of its text, modulo FOLDS) are held out from learning.
FOLDS = 5
HELD_OUT_FOLD = 0


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept for testing; a null id counts as held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % FOLDS == HELD_OUT_FOLD, F.lit(True))


def byte_bpe_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the bytes decoded from them."""
    model = byte_bpe.serialise_model(read_ranks(vocabulary_path("byte_bpe_multi_50k.tiktoken")))
    coded = read_table(spark, base_dir, "documents").select("doc_id", byte_bpe.encode(F.col("text"), model).alias("coded"))
    return coded.select("doc_id", "coded.n_tokens", F.sha2("coded.ids", 256).alias("ids_sha256"),
                        F.sha2(byte_bpe.decode(F.col("coded.ids"), model)["bytes"], 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the labelled documents outside the held-out fold."""
    docs = read_table(spark, base_dir, "documents")
    dictionaries = language.language_dictionaries(docs.where(~held_out()))
    found = docs.select("doc_id", held_out().alias("held_out"), language.identify(F.col("text"), dictionaries).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted")


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest id of its near-duplicate group."""
    docs = read_table(spark, base_dir, "documents")
    prints = simhash.stored(docs.select("doc_id", simhash.fingerprint(F.col("text")).alias("bits")), "fingerprints")
    groups = simhash.near_duplicates(prints)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def document_lengths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents by encoded length with the totals for every context limit."""
    ranks = read_ranks(vocabulary_path("byte_bpe_50k.tiktoken"))
    return token_lengths.context_limits(token_lengths.length_histogram(read_table(spark, base_dir, "documents"), ranks))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of every document lies in the training windows, with a checksum of its token ids."""
    ranks = read_ranks(vocabulary_path("byte_bpe_50k.tiktoken"))
    pieces = packing.pack(read_table(spark, base_dir, "documents"), ranks)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


#: Hosts and paths whose verdict is known.
URL_RULES = (
    url_templates.Rule("allow", "org", "/"),
    url_templates.Rule("block", "example.org", "/es/"),
    url_templates.Rule("block", "example.org", "/en/1"),
    url_templates.Rule("allow", "com", "/fr/"),
    url_templates.Rule("block", "com", "/de/"),
)


def judged_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict on every page's URL, by the longest rule that fits or by the path template of its host."""
    pages = read_table(spark, base_dir, "pages").select("page_id", "url")
    return url_templates.judge_urls(pages, URL_RULES).drop("url")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures of every document and whether it passes the plain limits and resembles its language and source."""
    docs = read_table(spark, base_dir, "documents")
    measured = outliers.stored(docs.select("doc_id", "lang", "source", outliers.measures(F.col("text")).alias("m")).select(
        "doc_id", "lang", "source", "m.*"), "quality-texts")
    by = ("lang", "source")
    return outliers.judge(measured, outliers.fit_groups(measured, by), by).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _kind_counts(spans: Column, kinds: Iterable[str]) -> list[Column]:
    """A column ``n_<kind>`` for each kind of span."""
    found = F.transform(spans, lambda s: s["kind"])
    return [(F.size(found) - F.size(F.array_remove(found, kind))).cast("bigint").alias(f"n_{kind}") for kind in kinds]


def document_identifiers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document: counts and digest of the well-formed identifiers, and all spans."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    spans = private_data.find_private_data(docs, private_data.learn_patterns(docs))

    formed = F.filter("spans", lambda s: s["well_formed"])
    return spans.select("doc_id", *_kind_counts(formed, private_data.KINDS),
                        F.sha2(_listed(formed), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document: counts and digest of those of a fixed form, and all spans."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    spans = docs.select("doc_id", secret_scan.find_secrets(F.col("text"), secret_scan.learn_secrets(docs)).alias("spans"))
    formed = F.filter("spans", lambda s: s["kind"] != "random")
    return spans.select("doc_id", *_kind_counts(formed, secret_scan.KINDS[:-1]),
                        F.sha2(_listed(formed), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def filter_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each of five text filters removes at every step of every order of applying them, per language."""
    failed = filter_audit.failed_filters(read_table(spark, base_dir, "documents"))
    return filter_audit.audit_orders(failed, read_table(spark, base_dir, "labels"))


def resampled_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's weight towards the benchmark texts, and the rank of the quarter that is drawn."""
    return resampling.resample(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


#: Every vector whose id this number divides asks for its nearest neighbours.
QUERY_EVERY = 20
NEIGHBOURS = 20


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nearest neighbours of every twentieth embedding among all others, by inner product."""
    table = read_table(spark, base_dir, "embeddings")
    return curve_search.nearest(table, F.col("vec_id") % QUERY_EVERY == 0, NEIGHBOURS)
