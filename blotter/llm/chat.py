"""Format conversations for training so that the text can be parsed back exactly.

A turn is written as ``<s>[INST]role[/INST]text</s>``.  The parser is a plain
grammar: the control strings of a rendered text must be those of whole turns,
in order, and each turn comes back as one role and one text.  Each turn is rendered as it is and
reparsed; where that does not return the source (a text that says ``</s>``,
say), its control strings get a backslash behind their first character and the
turn parses back identically.  Control strings that already carry backslashes
get one more, so taking one off always restores the source.

The loss mask covers the texts of the trained roles and nothing else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The strings that mark turns.
CONTROL = r"<s>|</s>|\[INST\]|\[/INST\]"
#: A control string with any number of backslashes behind its first character, and one with at least one.
ANY_LEVEL = r"([<\[])(\\*)(?=/?s>|/?INST\])"
ESCAPED = r"([<\[])\\(\\*)(?=/?s>|/?INST\])"
#: One turn: its role and its text.
TURN = r"(?s)<s>\[INST\](.*?)\[/INST\](.*?)</s>"
TURN_MARKS = r"<s>\[INST\]\[/INST\]</s>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, ANY_LEVEL, r"$1$2\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2")


def _render(role: Column, text: Column) -> Column:
    return F.concat(F.lit("<s>[INST]"), role, F.lit("[/INST]"), text, F.lit("</s>"))


def parse(rendered: Column) -> Column:
    """The turns of a rendered text as an array of ``role`` and ``text``; null where it breaks the grammar."""
    marks = F.array_join(F.regexp_extract_all(rendered, F.lit(f"({CONTROL})")), "")
    found = F.arrays_zip(*(F.regexp_extract_all(rendered, F.lit(TURN), F.lit(group)).alias(name)
                           for group, name in ((1, "role"), (2, "text"))))
    turns = F.transform(found, lambda turn: F.struct(unescape(turn["role"]).alias("role"), unescape(turn["text"]).alias("text")))
    return F.when(F.regexp_replace(marks, TURN_MARKS, "") == "", turns)


def format_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text", trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: its ``formatted`` text and the ``loss`` stretches (``start``, ``length``) in it.

    Turns stand in the order of ``turn``; repeated turn numbers follow role
    and text, and repeated rows stay.  A null role or text is written as an
    empty one, and rows without a conversation form one of their own.  Starts
    count characters from 1.
    """
    source = turns.select(F.col(conversation).alias("conversation"), F.col(turn).alias("turn"),
                          F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    plain = _render(F.col("role"), F.col("text"))
    same = F.coalesce(parse(plain) == F.array(F.struct("role", "text")), F.lit(False))
    written = source.withColumn("same", same).select(
        "conversation", "turn", "role", "text",
        F.when(F.col("same"), F.col("role")).otherwise(escape(F.col("role"))).alias("role_out"),
        F.when(F.col("same"), F.col("text")).otherwise(escape(F.col("text"))).alias("text_out"))
    written = written.withColumn("rendered", _render(F.col("role_out"), F.col("text_out")))
    order = Window.partitionBy("conversation").orderBy("turn", "role", "text")
    placed = written.select(
        "conversation", "rendered", F.row_number().over(order).alias("place"), (F.col("role") == trained_role).alias("trained"),
        F.length("text_out").alias("length"), F.sum(F.length("rendered").cast("bigint")).over(
            order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("end"))
    start = F.col("end") - F.length(F.lit("</s>")) - F.col("length") + 1
    whole = placed.groupBy("conversation").agg(F.sort_array(F.collect_list(F.struct(
        "place", "rendered", F.when(F.col("trained"), F.struct(start.alias("start"), "length")).alias("loss")))).alias("turns"))
    return whole.select(F.col("conversation").alias(conversation), F.array_join("turns.rendered", "").alias("formatted"),
                        F.array_compact("turns.loss").alias("loss"))


def read_back(formatted: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """What the formatted conversations say when they are parsed again: counts and digests of turns and loss text."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join(F.transform("loss", lambda part: unescape(F.substring(
        F.col("formatted"), part["start"].cast("int"), part["length"]))), "")
    parsed = formatted.select(conversation, parse(F.col("formatted")).alias("turns"), loss.alias("trained"), "formatted")
    return parsed.select(
        conversation, F.size("turns").cast("bigint").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("trained").cast("bigint").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"))
