"""Language identification by compression.

A text compresses best with a dictionary of its own language.  Each language
gets a zstandard raw-content dictionary made of labelled texts; a text is
compressed with every dictionary and the smallest total names its language.
A text that compresses almost equally well with two languages is rejected.

Texts are lower-cased and compressed in chunks, so the dictionary keeps
counting however long a text is, and every chunk of a text is used.
"""

from __future__ import annotations

from collections.abc import Callable

import regex
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.texts import per_value
from blotter.workspace import stored

#: Dictionary bytes per language, labelled texts sampled for it, and characters taken of each.
DICTIONARY_BYTES = 65_536
SAMPLE_TEXTS = 300
SAMPLE_CHARS = 600
CHUNK_BYTES = 2_000
LEVEL = 5
#: A smaller lead over the second language than this share of its size is too narrow.
MIN_MARGIN = 0.01
UNDETERMINED = "und"
LETTER = regex.compile(r"\p{L}")
#: Parts in which the texts of a language are ranked before the language as a whole.
RANKED_PARTS = 64


def language_dictionaries(labelled: DataFrame, text: str = "text", lang: str = "lang",
                          sample_texts: int = SAMPLE_TEXTS) -> dict[str, bytes]:
    """Raw dictionary content per language from a bounded sample of labelled texts.

    The sample takes the ``sample_texts`` texts with the smallest hashes of
    each language, so it is the same on every run.  Texts that open alike count
    once, however many copies there are.  Rows without a language or without
    text teach nothing.
    """
    opening = F.lower(F.substring(text, 1, SAMPLE_CHARS))
    known = labelled.where(F.col(lang).isNotNull() & (F.length(text) > 0)).select(
        F.col(lang).alias("lang"), F.xxhash64(text).alias("hash"), opening.alias("sample"))
    # Only hashes are dealt and ranked; a text among the first of its language is so in its part too.
    chosen = known.groupBy("lang", F.xxhash64("sample").alias("opening")).agg(F.min("hash").alias("hash")).withColumn(
        "part", F.pmod("opening", F.lit(RANKED_PARTS)))
    for keys in (("lang", "part"), ("lang",)):
        order = Window.partitionBy(*keys).orderBy("hash", "opening")
        chosen = chosen.withColumn("place", F.row_number().over(order)).where(F.col("place") <= sample_texts)
    # At most ``sample_texts`` rows per language.
    chosen = stored(chosen.select("lang", "hash", "place"), "language-sample")
    sample = known.join(chosen, ["lang", "hash"]).groupBy("lang", "place").agg(F.min("sample").alias("sample"))
    texts: dict[str, list[str]] = {}
    for row in sorted(sample.collect()):
        texts.setdefault(row.lang, []).append(row.sample)
    return {name: "\n".join(found).encode()[:DICTIONARY_BYTES] for name, found in sorted(texts.items())}


def classifier(dictionaries: dict[str, bytes], min_margin: float = MIN_MARGIN) -> Callable[[str | None], tuple]:
    """A function from a text to (language, score, accepted)."""
    compressors = {}
    for name, content in dictionaries.items():
        dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(level=LEVEL)
        compressors[name] = zstandard.ZstdCompressor(
            level=LEVEL, dict_data=dictionary, write_content_size=False, write_checksum=False, write_dict_id=False).compress

    def classify(text: str | None) -> tuple[str, float, bool]:
        if not text or not compressors or not LETTER.search(text):
            return UNDETERMINED, 0.0, False
        content = text.lower().encode()
        chunks = [content[i:i + CHUNK_BYTES] for i in range(0, len(content), CHUNK_BYTES)]
        sizes = sorted((sum(len(compress(chunk)) for chunk in chunks), name) for name, compress in compressors.items())
        score = 1.0 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0
        return sizes[0][1], score, score >= min_margin

    return classify


def identify(text: Column, dictionaries: dict[str, bytes], min_margin: float = MIN_MARGIN) -> Column:
    """Struct of ``lang``, ``score`` (lead over the second language, 0 to 1) and ``accepted``.

    A text that is null or has no letter is ``und`` with score 0 and not
    accepted; equal sizes go to the language first in the alphabet.
    """
    return per_value(text, "lang string, score double, accepted boolean", lambda: classifier(dictionaries, min_margin))
