r"""Format conversations as one training text each, with a loss mask.

A message is ``<|start|>role<|text|>text<|end|>``.  Adjacent turns of one role
share a message; ``<|next|>`` stands between their texts.  All control strings
begin with ``<|``, and that pair inside a role or text gets a backslash after
``<`` (``<\|``, and one more for each that is there already), so every text can
be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, TEXT, NEXT, END = "<|start|>", "<|text|>", "<|next|>", "<|end|>"
LEARNED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def format_conversations(turns: DataFrame, learned_role: str = LEARNED_ROLE) -> DataFrame:
    """One row a conversation: ``conv_id``, ``formatted`` and its ``segments``.

    ``segments`` are the pieces of ``formatted`` in order, each with ``loss``: true
    for the texts of ``learned_role``.  Turns sort by turn, then role, then text, a
    null turn first; null roles and texts are empty; repeated rows are turns of their
    own; a null ``conv_id`` is one conversation; further columns are ignored.  A
    conversation is one value and must fit into a task's memory.
    """
    blank = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    gathered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(
        F.struct(F.col("turn"), blank("role").alias("role"), blank("text").alias("text")))).alias("t"))
    roles = F.transform("t", lambda x: x["role"])
    earlier = gathered.withColumn("before", F.concat(
        F.array(F.lit(None).cast("string")), F.slice(roles, F.lit(1), F.size("t") - 1)))

    def pieces(turn: Column, before: Column) -> Column:
        opening = F.concat(F.when(before.isNull(), F.lit("")).otherwise(F.lit(END)),
                           F.lit(START), escaped(turn["role"]), F.lit(TEXT))
        mark = F.when(turn["role"].eqNullSafe(before), F.lit(NEXT)).otherwise(opening)
        return F.array(F.struct(mark.alias("text"), F.lit(False).alias("loss")),
                       F.struct(escaped(turn["text"]).alias("text"),
                                (turn["role"] == learned_role).alias("loss")))

    closing = F.array(F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")))
    return (earlier.select("conv_id", F.concat(F.flatten(F.zip_with("t", "before", pieces)), closing)
                           .alias("segments"))
            .withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), "")))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text: an array of ``role`` and ``text``."""
    quoted = lambda mark: mark.replace("|", r"\|")
    messages = F.filter(F.split(formatted, quoted(START)), lambda _, at: at > 0)

    def turns(message: Column) -> Column:
        halves = F.split(F.regexp_replace(message, quoted(END) + "$", ""), quoted(TEXT))
        return F.transform(F.split(halves[1], quoted(NEXT)), lambda text: F.struct(
            unescaped(halves[0]).alias("role"), unescaped(text).alias("text")))

    return F.flatten(F.transform(messages, turns))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read the result back and digest the turns and the learned text."""
    done = format_conversations(turns).withColumn("back", read_turns(F.col("formatted")))
    lines = F.transform("back", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]),
                                       lambda s: unescaped(s["text"])), "")
    return (done.withColumn("learned", learned)
            .select("conv_id", F.size("back").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
                    F.length("learned").cast("long").alias("loss_chars"),
                    F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
