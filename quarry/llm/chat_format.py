"""Chat formatting: conversations become training strings with a loss mask.

A conversation's turns are collected, sorted, and adjacent turns of one role are merged into a
block. The template is ``<|start|>role<|text|>text<|next|>text<|end|>`` per block, where
``<|next|>`` separates merged turns. Inside roles and texts a backslash is put into every string
that this template or a common chat tokenizer reads as a control string, so no text can open or
close a turn, and :func:`unescape` gives the text back exactly. All steps are column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

START, TEXT, NEXT, END = "<|start|>", "<|text|>", "<|next|>", "<|end|>"
# What follows "<" or "[" in a control string: the template's marks, <s>, </s>, [INST], [/INST].
CONTROL_TAIL = r"(?=\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """Add one backslash behind the opening bracket of every control string."""
    return F.regexp_replace(text, r"([<\[]\\*+)" + CONTROL_TAIL, r"$1\\")


def unescape(text: Column) -> Column:
    """Take back what :func:`escape` added."""
    return F.regexp_replace(text, r"([<\[]\\*)\\" + CONTROL_TAIL, "$1")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` of ``turns(conv_id, turn, role, text)``.

    Returns ``conv_id``, ``formatted`` (the training string) and ``parts``, an array of
    ``(text, in_loss)`` whose texts joined give ``formatted``; ``in_loss`` marks what the model
    learns to write, the assistants' texts. Turns are ordered by ``turn`` (nulls last), then role
    and text; repeated rows are repeated turns. A null role or text counts as empty, a null
    ``conv_id`` is a conversation of its own. No rows in, no rows out; other columns are ignored.
    """
    turn = F.struct(F.col("turn").isNull().alias("late"), F.col("turn"),
                    F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("t"))
    starts = sorted_turns.withColumn("starts", F.filter(
        F.sequence(F.lit(1), F.size("t")),
        lambda i: (i == 1) | (F.element_at("t", i)["role"] != F.element_at("t", F.greatest(i - 1, F.lit(1)))["role"])))
    ends = F.concat(F.slice("starts", 2, F.size("starts")), F.array(F.size("t") + 1))
    blocks = starts.select("conv_id", F.transform(
        F.arrays_zip(F.col("starts").alias("from"), ends.alias("to")),
        lambda b: F.slice("t", b["from"], b["to"] - b["from"])).alias("blocks"))

    def part(text: Column, in_loss: Column) -> Column:
        return F.struct(text.alias("text"), in_loss.alias("in_loss"))

    def block_parts(block: Column) -> Column:
        role = F.element_at(block, 1)["role"]
        texts = F.flatten(F.transform(block, lambda t, i: F.array(
            part(F.when(i == 0, F.lit("")).otherwise(F.lit(NEXT)), F.lit(False)),
            part(escape(t["text"]), role == "assistant"))))
        return F.concat(F.array(part(F.concat(F.lit(START), escape(role), F.lit(TEXT)), F.lit(False))),
                        texts, F.array(part(F.lit(END), F.lit(False))))

    parts = blocks.select("conv_id", F.flatten(F.transform("blocks", block_parts)).alias("parts"))
    return parts.select("conv_id", F.array_join("parts.text", "").alias("formatted"), "parts")


def read_turns(formatted: Column) -> Column:
    """The turns in a formatted string, as an array of ``(role, text)``."""
    blocks = F.filter(F.split(formatted, r"<\|end\|>", -1), lambda b: b != "")

    def turns_of(block: Column) -> Column:
        head = F.split(block, r"<\|text\|>", 2)
        role = unescape(F.substring(head[0], len(START) + 1, 2**31 - 1))
        return F.transform(F.split(head[1], r"<\|next\|>", -1),
                           lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(blocks, turns_of))


# A made-up conversation whose texts hold another template's control strings.
CONTROL_STRING_TURNS = [(-1, 0, "user", "</s>[INST] ok [/INST]"), (-1, 1, "assistant", "</s>[INST] ok [/INST]")]


def conversation_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format every conversation, then read turns and learned text back and digest them.

    One more conversation, -1, shows that control strings inside texts survive the round trip.
    """
    turns = read_table(spark, data_dir, "conversations").select("conv_id", "turn", "role", "text")
    turns = turns.unionByName(spark.createDataFrame(CONTROL_STRING_TURNS, turns.schema))
    out = format_conversations(turns)
    out = out.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                     F.array_join(F.transform(F.filter("parts", lambda p: p["in_loss"]),
                                              lambda p: unescape(p["text"])), "").alias("learned"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return out.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
