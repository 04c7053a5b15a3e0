"""The corpus pipeline: raw documents to a deduplicated, decontaminated and mixed training corpus.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps, with the columns
of the ``documents`` table. :func:`run` writes every stage's result and hands it to the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.llm import decontamination, language_id, line_dedup, mixing, simhash_groups
from quarry.llm.common import materialised
from quarry.sources.tables import read_table

#: Texts with a smaller share of familiar letters are not taken for language.
MIN_FAMILIARITY = 0.6


def recognised_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose text is in no known language, and label the others by their text.

    The labels among ``docs`` train the model.
    """
    return language_id.drop_unrecognised(docs, language_id.fit(docs), MIN_FAMILIARITY)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut lines that repeat an earlier line of any document."""
    return line_dedup.drop_repeated_lines(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash_groups.keep_one_per_group(docs, shingle_words=3, max_bits=2)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of the benchmark, and drop documents that mostly consist of them."""
    return decontamination.remove_leaks(docs, read_table(spark, data_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their weights."""
    return mixing.mix(docs)


STAGES = [
    ("language ID", recognised_language),
    ("line dedup", without_repeated_lines),
    ("SimHash near-dedup", one_of_each_group),
    ("benchmark decontamination", without_benchmark),
    ("mixing", mixed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialised(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
