"""Mixing sources to target weights by pivotal rounding.

A source's share of the mix gives each of its documents a fractional number of copies. Pairs of
documents then pass words between each other, in a random direction that keeps every expectation,
until one of the two has a whole number of copies. The words of the pair do not change, so a
source misses its target by less than the one document that is left last. What is left of every
group of documents meets in the next level of a reduction tree.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import WORDS, documents, materialised

MAX_COPIES = 2
#: A document with over 1/LARGE of its source's words is rounded first, against all of the rest.
LARGE = 64
#: Documents that one task pairs at a time.
GROUP = 4096
NEAR_ZERO = 1e-9


def source_targets(sizes: DataFrame, share: float, weights: tuple[int, ...]) -> DataFrame:
    """Words that each source should give: ``(source, source_size, target)``.

    ``share`` times all words are split by ``weights``, which repeat over the sources in the order
    of their names (null last). No target is above ``MAX_COPIES`` times its source; what is cut
    off goes to the others by weight, until none is above.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # numbers in name order: the place in a sorted part plus the rows of the parts before
    placed = materialised(sources.orderBy(F.asc_nulls_last("source")).withColumn("at", F.monotonically_increasing_id()), "sources")
    part = F.shiftright("at", 33)
    before, seen = {}, 0
    for row in sorted(placed.groupBy(part.alias("part")).count().collect()):
        before[row.part] = seen - (row.part << 33)
        seen += row["count"]
    if not seen:
        return placed.select("source", "source_size", F.lit(0.0).alias("target"))
    number = F.col("at") + F.element_at(F.create_map(*(F.lit(x).cast("long") for kv in before.items() for x in kv)), part)
    weighed = placed.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (number % len(weights) + 1).cast("int")))
    limit = F.col("source_size") * float(MAX_COPIES)
    total = weighed.agg(F.sum("source_size")).first()[0] * share
    per_weight = -1.0
    while True:
        capped = limit < per_weight * F.col("weight")
        held, free = weighed.agg(F.sum(F.when(capped, limit).otherwise(0.0)), F.sum(F.when(capped, 0).otherwise(F.col("weight")))).first()
        level = (total - held) / free if free else per_weight
        if level <= per_weight * (1 + 1e-12):
            break
        per_weight = level
    return weighed.select("source", "source_size", F.least(limit, F.lit(per_weight) * F.col("weight")).alias("target"))


def round_large(rows: pd.DataFrame) -> pd.DataFrame:
    """Copies of one source's large documents, and the rate that is left for all the others.

    Each document in turn, largest first, trades words with the whole rest of the source. If the
    rest cannot give or take them, the document is rounded the other way.
    """
    rows = rows.sort_values(["size", "order", "doc_id"], ascending=[False, True, True], kind="stable")
    rate, rest = float(rows["rate"].iloc[0]), float(rows["source_size"].iloc[0])
    random = np.random.default_rng(abs(int(rows["order"].iloc[0])))
    copies = []
    for size in rows["size"].tolist():
        rest -= size
        low = math.floor(rate + NEAR_ZERO)
        part = max(0.0, rate - low)
        options = []  # distance outside what the rest can take, copies, new rate
        for n in ([low + 1, low] if random.random() < part else [low, low + 1]):
            new = rate + (rate - n) * size / rest if rest > 0 else rate
            outside = max(0.0, -new, new - MAX_COPIES) if rest > 0 else abs(rate - n)
            options.append((outside if outside > NEAR_ZERO else 0.0, n, min(max(new, 0.0), MAX_COPIES)))
        _, n, rate = min((o for o in options if o[1] <= MAX_COPIES), key=lambda o: o[0])
        copies.append(n)
    return rows.assign(copies=np.array(copies, np.int64), rate=rate)


def settle(rows: pd.DataFrame) -> pd.DataFrame:
    """Pair the documents of a group until at most one has a fractional number of copies.

    ``copies`` holds whole copies, ``part`` the fraction still open; 0 when settled.
    """
    rows = rows.sort_values(["order", "doc_id", "size"], kind="stable")
    size, part, copies = (rows[c].to_list() for c in ("size", "part", "copies"))
    draws = np.random.default_rng(abs(int(rows["order"].iloc[0]))).random(len(rows)).tolist()
    open_at = None
    for i in range(len(rows)):
        if part[i] <= NEAR_ZERO:
            part[i] = 0.0
            continue
        if open_at is None:
            open_at = i
            continue
        a, b = open_at, i
        up_b = min((1 - part[b]) * size[b], part[a] * size[a])  # words that a can give to b
        up_a = min((1 - part[a]) * size[a], part[b] * size[b])
        moved = up_b if draws[i] * (up_a + up_b) < up_a else -up_a
        part[b] += moved / size[b]
        part[a] -= moved / size[a]
        open_at = None
        for k in (a, b):
            if part[k] >= 1 - NEAR_ZERO:
                part[k], copies[k] = 0.0, copies[k] + 1
            elif part[k] <= NEAR_ZERO:
                part[k] = 0.0
            else:
                open_at = k
    return rows.assign(part=part, copies=copies).drop(columns="group")


def choose_copies(sizes: DataFrame, share: float = 1.5, weights: tuple[int, ...] = (5, 2, 1)) -> DataFrame:
    """How often the mix takes each row of ``sizes(doc_id, source, size)``.

    Adds ``source_size``, ``target`` (words of the source in the mix) and ``copies``, 0 to 2.
    A row of size 0 is taken 0 times. Random choices follow from the ids, so reruns agree.
    """
    targets = source_targets(sizes, share, weights).withColumnRenamed("source", "of")
    rows = sizes.join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    rows = rows.withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
    # ids as text from here on: beside a null, pandas would round numbers to doubles
    rows = materialised(rows.withColumns({"order": F.xxhash64("doc_id", "size"), "doc_id": F.col("doc_id").cast("string")}), "mix_rates")
    kinds = rows.schema
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kinds)
    is_large = F.col("size") * LARGE > F.col("source_size")
    large = materialised(rows.where(is_large).groupBy("source").applyInPandas(round_large, f"{fields}, copies long"), "mix_large")
    rest_rate = large.groupBy(F.col("source").alias("of")).agg(F.min("rate").alias("rest_rate"))
    small = rows.where(~is_large).join(rest_rate, F.col("source").eqNullSafe(F.col("of")), "left").drop("of")
    small = small.withColumn("rate", F.coalesce("rest_rate", "rate")).drop("rest_rate")
    done = [large.drop("rate", "order"),
            small.where("size = 0").withColumn("copies", F.lit(0).cast("long")).drop("rate", "order")]
    whole = F.floor(F.col("rate") + NEAR_ZERO)
    level = small.where("size > 0").withColumn("copies", whole).withColumn("part", F.greatest(F.col("rate") - whole, F.lit(0.0))).drop("rate")
    groups = math.ceil((rows.groupBy("source").count().agg(F.max("count")).first()[0] or 0) / GROUP)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in level.schema)
    while True:
        groups = max(1, groups)
        level = materialised(level.withColumn("group", F.pmod(F.xxhash64("order", F.lit(groups)), F.lit(groups)))
                             .groupBy("source", "group").applyInPandas(settle, schema), "mix_level")
        if groups == 1:
            break
        done.append(level.where("part = 0").drop("part", "order"))
        level = level.where("part > 0")
        groups = groups // GROUP
    # the last open document of a source is rounded at random
    chance = F.pmod(F.xxhash64("order", F.lit("last")), F.lit(1 << 20)) / (1 << 20)
    done.append(level.withColumn("copies", F.col("copies") + (chance < F.col("part")).cast("long")).drop("part", "order"))
    out = done[0]
    for rows in done[1:]:
        out = out.unionByName(rows)
    return out.withColumn("doc_id", F.col("doc_id").cast(sizes.schema["doc_id"].dataType))


def document_sizes(docs: DataFrame) -> DataFrame:
    """``(doc_id, source, size)``: the number of words of each text, 0 for a null text."""
    words = F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long")
    return docs.select("doc_id", "source", words.alias("size"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents to 150 % of their words, and tell how many words each one gives."""
    mixed = choose_copies(materialised(document_sizes(documents(spark, data_dir, "doc_id", "source", "text")), "sizes"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def mix(docs: DataFrame, share: float = 1.5, weights: tuple[int, ...] = (5, 2, 1)) -> DataFrame:
    """``docs(doc_id, source, text, ...)`` with each row repeated as often as the mix takes it.

    Rows with equal ids are one document and get the same number of copies, the highest of theirs.
    """
    copies = choose_copies(materialised(document_sizes(docs), "sizes"), share, weights)
    copies = copies.groupBy(F.col("doc_id").alias("mixed_id")).agg(F.max("copies").cast("int").alias("mixed_copies")).where("mixed_copies > 0")
    joined = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("own_id")).join(copies, F.col("own_id").eqNullSafe(F.col("mixed_id")))
    return joined.select("row", F.explode(F.array_repeat(F.lit(1), F.col("mixed_copies")))).select("row.*")
