"""Prepare a document table for language-model training, stage by stage.

Every stage takes (spark, docs, folder) and works on all documents its
predecessor kept; all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import language, outliers, packing, private_data, simhash
from blotter.llm.vocabulary import read_ranks, vocabulary_path
from blotter.sources.tables import read_table
from blotter.workspace import stored


def keep_clear_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents without letters, null and empty ones included, and those that no language compresses clearly best."""
    return docs.where(language.identify(F.col("text"), language.language_dictionaries(docs))["accepted"])


def keep_good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop short and repetitive documents and outliers of their language and source; null texts have no words and go."""
    return outliers.good_documents(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group; null and empty texts form one group."""
    return simhash.one_per_group(docs)


def redact_private_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind; ``n_chars`` follows the new text, and null texts stay as they are."""
    redacted = private_data.redact(docs, private_data.learn_patterns(docs))
    return redacted.withColumn("n_chars", F.coalesce(F.length("text").cast("bigint"), F.col("n_chars")))


def pack_windows(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training windows; a null or empty text is its end token alone."""
    return packing.pack(docs, read_ranks(vocabulary_path("byte_bpe_50k.tiktoken")))


STAGES = [
    ("language identification", keep_clear_languages),
    ("quality rules", keep_good_documents),
    ("near-duplicates", keep_one_of_each_group),
    ("private data", redact_private_data),
    ("packing", pack_windows),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The packed windows of the folder's ``documents`` after all stages; each stage's result is stored."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
