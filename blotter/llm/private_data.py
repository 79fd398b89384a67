"""Personal data in texts: identifiers of fixed form, and others found by the words they follow.

Well-formed e-mail addresses, IP addresses, payment cards and phone numbers
are found by their form and serve as seeds.  The label before an identifier,
a word or the end of one, is a lexical pattern.  Patterns and the identifier-like strings behind them form
a graph that is scored in turns: a pattern is as good as the share of its
uses that confirmed identifiers follow, and a string is as good as the
patterns it follows.  Strings behind high-confidence patterns are identifiers
too, even where their form alone proves nothing.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.texts import per_value
from blotter.workspace import stored

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone")

LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A match takes a whole run of digits, so none starts inside a run.
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
HINT = re.compile(r"[0-9@]")

#: Strings that may be identifiers if their context says so: addresses without a dotted domain, and long numbers.
LOOSE_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++ ?(?:@|\(at\)|\[at\]) ?[A-Za-z0-9.-]*[A-Za-z0-9]")
LOOSE_NUMBER = re.compile(r"\(?[0-9](?:[\x20()./-]{0,2}[0-9])++")
PHONE_DIGITS = range(7, 12)
CARD_DIGITS = range(12, 20)
SPACES = " \t\n\v\f\r"
#: Places inside a word where an identifier could start: before a number, or where a run of address characters begins.
STARTS = (r"(?<=[^\x20\x09-\x0D])(?=[+(])|(?<=[^\x20\x09-\x0D0-9])(?=[0-9])"
          r"|(?<=[^\x20\x09-\x0DA-Za-z0-9._%+-])(?=[A-Za-z0-9._%+-])")
START = re.compile(STARTS)

#: A pattern needs so many different seeds, and this share of its uses followed by identifiers.
MIN_SEEDS = 3
MIN_CONFIDENCE = 0.5
TURNS = 3


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_CHARS:
            start -= 1
        found = DOMAIN.match(text, at) if start < at else None
        if found:
            yield start, found.end()
        free = found.end() if found else at + 1
        at = text.find("@", free)


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def well_formed(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of every identifier that its form proves, in order."""
    spans = [(start, 0, end) for start, end in _emails(text)]
    spans += [(m.start(), 1, m.end()) for m in IP.finditer(text)
              if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m[0].split("."))]
    spans += [(m.start(), 2, m.end()) for m in CARD.finditer(text)
              if 12 <= len(digits := _digits(m[0])) <= 19 and _passes_luhn(digits)]
    spans += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(spans)


def _loose(text: str, taken: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """Identifier-like strings outside the ``taken`` spans."""
    found = [(m.start(), 0, m.end()) for m in LOOSE_EMAIL.finditer(text)] if "@" in text or "at)" in text or "at]" in text else []
    for m in LOOSE_NUMBER.finditer(text):
        n = len(_digits(m[0]))
        if n in PHONE_DIGITS or n in CARD_DIGITS:
            found.append((m.start(), 3 if n in PHONE_DIGITS else 2, m.end()))
    at = 0
    for start, kind, end in sorted(found):
        while at < len(taken) and taken[at][2] <= start:
            at += 1
        if all(end <= s or start >= e for s, _, e in taken[at:at + len(KINDS)]):
            yield start, kind, end


def _context(text: str, start: int) -> str:
    """The label before a mention in lower case: the last part of the text there that ``_labels`` counts; may be empty."""
    while start and text[start - 1] in SPACES:
        start -= 1
    end = start
    while start and text[start - 1] not in SPACES and (start == end or not START.match(text, start)):
        start -= 1
    return text[start:end].lower()


def mentions(text: Column) -> Column:
    """Struct with the ``found`` array of seeds and identifier-like strings, each with its context, value and place."""

    def prepare() -> Callable[[str | None], tuple[list]]:
        def find(text: str | None) -> tuple[list]:
            if not text or not HINT.search(text):
                return ([],)
            seeds = well_formed(text)
            every = [(*s, True) for s in seeds] + [(*s, False) for s in _loose(text, seeds)]
            return ([{"kind": KINDS[kind], "context": _context(text, start), "value": text[start:end],
                      "seed": seed, "start": start, "end": end}
                     for start, kind, end, seed in every],)
        return find

    return per_value(text, "found array<struct<kind:string,context:string,value:string,seed:boolean,start:int,end:int>>", prepare)


def _labels(text: Column) -> Column:
    """The words of a text in lower case, cut wherever an identifier could start, so that ``tel:`` of ``tel:+1`` counts."""
    return F.split(F.lower(F.regexp_replace(text, STARTS, " ")), r"[\x20\x09-\x0D]+")


def learn_patterns(docs: DataFrame, text: str = "text") -> DataFrame:
    """``kind``, ``context`` and ``confidence`` of every context word whose uses mostly precede identifiers.

    All texts count.  Copies of a text add uses but no new seeds.
    """
    found = docs.select(F.explode(mentions(F.col(text))["found"]).alias("m")).select("m.*").where("context != ''")
    links = stored(found.groupBy("kind", "context", "value").agg(F.count(F.lit(1)).alias("n"), F.max("seed").alias("seed")),
                   "mentions")
    seeded = links.groupBy("kind", "context").agg(F.count_if("seed").alias("n_seeds")).where(F.col("n_seeds") >= MIN_SEEDS)
    # Stored, so that Spark knows the size of this short list and sends it to the texts instead of shuffling their words.
    contexts = stored(seeded.select("context").distinct(), "contexts")
    words = docs.select(F.explode(_labels(F.col(text))).alias("context"))
    uses = words.join(contexts, "context", "left_semi").groupBy("context").agg(F.count(F.lit(1)).alias("uses"))
    patterns = stored(seeded.join(uses, "context"), "patterns")
    links = links.join(patterns, ["kind", "context"])
    values = links.select("kind", "value", F.col("seed").cast("double").alias("belief")).distinct()
    for turn in range(TURNS):
        share = F.least(F.sum(F.col("n") * F.col("belief")) / F.first("uses"), F.lit(0.999))
        scored = stored(links.join(values, ["kind", "value"]).groupBy("kind", "context").agg(
            share.alias("confidence")), "patterns")
        if turn < TURNS - 1:
            doubt = F.exp(F.sum(F.log1p(-F.col("confidence"))))
            values = links.join(scored.select("kind", "context", "confidence"), ["kind", "context"]).groupBy("kind", "value").agg(
                F.when(F.max("seed"), 1.0).otherwise(1 - doubt).alias("belief"))
    return stored(scored.where(F.col("confidence") >= MIN_CONFIDENCE), "patterns")


def _with_learned(docs: DataFrame, patterns: DataFrame, text: str) -> DataFrame:
    """Each row as ``document``, with ``input``: its text and the spans in it that ``patterns`` reveal.

    The spans depend on the text alone, so copies share them and rows need no id.
    """
    key = F.sha2(F.col(text), 256).alias("key")
    loose = docs.select(key, F.explode(mentions(F.col(text))["found"]).alias("m")).select("key", "m.*").where("not seed and context != ''")
    # Stored, so that Spark sends a short list to the documents instead of shuffling their texts.
    learned = stored(loose.join(patterns.select("kind", "context"), ["kind", "context"], "left_semi").groupBy("key").agg(
        F.collect_set(F.struct("kind", "start", "end")).alias("learned")), "learned-spans")
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document"), key)
    return rows.join(learned, "key", "left").select(
        "document", F.struct(F.col("document").getField(text).alias("text"), "learned").alias("input"))


def _find(text: str | None, learned: list[dict] | None) -> list[tuple[int, int, int, bool]]:
    """The (start, kind number, end, well-formed) spans of a text, in order."""
    if not text or not HINT.search(text):
        return []
    return sorted([(*s, True) for s in well_formed(text)]
                  + [(s["start"], KINDS.index(s["kind"]), s["end"], False) for s in learned or ()])


def find_private_data(docs: DataFrame, patterns: DataFrame, text: str = "text") -> DataFrame:
    """Add the ``spans`` of each text: ``kind``, ``start`` and ``end`` in characters, and whether it is ``well_formed``.

    A null or empty text has no spans.  A column named ``spans`` is replaced.
    """

    def prepare() -> Callable[[dict], tuple[list]]:
        return lambda row: ([{"kind": KINDS[kind], "start": start, "end": end, "well_formed": formed}
                             for start, kind, end, formed in _find(**row)],)

    found = per_value(F.col("input"), "spans array<struct<kind:string,start:int,end:int,well_formed:boolean>>", prepare)
    columns = [F.col(f"document.`{c}`") for c in docs.columns if c != "spans"]
    return _with_learned(docs, patterns, text).select("document", found["spans"].alias("spans")).select(*columns, "spans")


def redact(docs: DataFrame, patterns: DataFrame, text: str = "text") -> DataFrame:
    """Replace each identifier in the texts by its kind in brackets; overlapping ones become one. Null stays null."""

    def clean(row: dict) -> tuple[str | None]:
        whole, parts, done = row["text"], [], 0
        for start, kind, end, _ in _find(**row):
            if start >= done:
                parts += (whole[done:start], f"[{KINDS[kind].upper()}]")
            done = max(done, end)
        return ("".join(parts) + whole[done:] if parts else whole,)

    redacted = per_value(F.col("input"), "text string", lambda: clean)["text"].alias("redacted")
    return _with_learned(docs, patterns, text).select("document", redacted).select(
        *(F.col("redacted").alias(c) if c == text else F.col(f"document.`{c}`") for c in docs.columns))
