"""Fill-in-the-middle examples: a text is cut into prefix, middle and suffix, and the middle moves to the end.

A text is a run of units, lines by default. How many it has is counted once; two places among them,
drawn from a hash of the document's id, then go into a pattern of the row's own, whose possessive
groups take exactly that many units each. One match thus captures all three parts, and its
replacement is the finished example. All steps are column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import documents

#: A line with its line feed, or what follows the last one. Possessive, so that no match is tried twice.
LINE = r"[^\n]*+\n|[^\n]++"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARK = "<[PSM]>"
#: What a match is replaced by: groups 1 to 3 are prefix, middle and suffix.
PREFIX_FIRST = f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2"
SUFFIX_FIRST = f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2"


def draws(seed: int) -> list[Column]:
    """Four numbers from 0 to 2**32 - 1 that follow from ``seed`` and ``doc_id``."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


def to_fill_in_middle(docs: DataFrame, unit: str = LINE, seed: int = 7, percent: int = 100,
                      suffix_first_percent: int = 50) -> DataFrame:
    """``docs(doc_id, text)`` to ``(doc_id, n, form, output)``, one row per row.

    ``n`` is the number of matches of ``unit``, a regular expression that covers any text without gaps.
    ``form`` tells how ``output`` is built: ``psm`` and ``spm`` start with the prefix and the suffix,
    and ``plain`` is the text itself. Plain are the texts left out by ``percent``, empty and null ones,
    and those that hold one of the marks. The cut is the same in every run; rows with equal ids and
    texts get equal cuts, and a null id counts as an empty one. Texts of any length are cut whole;
    other columns are ignored.
    """
    first, second, chosen, order = draws(seed)
    text = F.coalesce("text", F.lit(""))
    counted = docs.select("doc_id", text.alias("text"), F.regexp_count(text, F.lit(unit)).cast("long").alias("n"))
    places = counted.withColumns({"one": first % (F.col("n") + 1), "two": second % (F.col("n") + 1)})
    start, end = F.least("one", "two"), F.greatest("one", "two")
    pattern = F.concat(F.lit(rf"(?s)\A((?:{unit}){{"), start, F.lit(rf"}}+)((?:{unit}){{"), end - start, F.lit("}+)(.*+)"))
    plain = (F.col("text") == "") | F.col("text").rlike(MARK) | (chosen % 100 >= percent)
    form = F.when(plain, "plain").when(order % 100 < suffix_first_percent, "spm").otherwise("psm")
    formed = places.select("doc_id", "text", "n", form.alias("form"), pattern.alias("pattern"))
    replacement = F.when(F.col("form") == "spm", SUFFIX_FIRST).otherwise(PREFIX_FIRST)
    output = F.when(F.col("form") == "plain", F.col("text")).otherwise(F.regexp_replace("text", F.col("pattern"), replacement))
    return formed.select("doc_id", "n", "form", output.alias("output"))


def read_parts(examples: DataFrame) -> DataFrame:
    """``examples`` with ``prefix``, ``middle`` and ``suffix``, read back from ``form`` and ``output``; null if plain."""
    parts = F.when(F.col("form") != "plain", F.split("output", MARK, -1))
    split = examples.withColumn("parts", parts)
    suffix_first = F.col("form") == "spm"
    return split.withColumns({
        "prefix": F.when(suffix_first, F.get("parts", 2)).otherwise(F.get("parts", 1)),
        "middle": F.get("parts", 3),
        "suffix": F.when(suffix_first, F.get("parts", 1)).otherwise(F.get("parts", 2)),
    }).drop("parts")


def document_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """A fill-in-the-middle example of every document, and digests that show it can be undone."""
    read = read_parts(to_fill_in_middle(documents(spark, data_dir, "doc_id", "text")))
    restored = F.when(F.col("form") == "plain", F.col("output")).otherwise(F.concat("prefix", "middle", "suffix"))
    return read.select(
        "doc_id", "n", "form",
        F.length("prefix").cast("long").alias("prefix_chars"),
        F.length("middle").cast("long").alias("middle_chars"),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored, 256).alias("restored_sha256"),
    )
