"""Fuzzy line deduplication with MinHash.

Minima of the hashes of a line's character windows, in bands, bring lines that are alike into common
buckets. Lines of a bucket are compared exactly by the Jaccard similarity of their shingles, links are
joined to components, and of each component the first line stays.

Spark cuts, groups and joins the lines. Shingles are hashed and compared in Arrow batches by numpy,
so they never become rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from quarry.llm.common import components, documents, materialised

SIMILARITY = 0.8
#: Characters of the windows whose minima sign a line. Unlike lines share far fewer of them than of the shorter shingles,
#: so they seldom meet by chance, however many lines there are.
WINDOW_CHARS = 7
#: Lines that agree in all minima of a band share a bucket. Single changed characters that leave lines a similarity of 0.8
#: leave their windows one of 0.72 or more. With these numbers such lines share a bucket with probability 0.98.
BANDS, BAND_MINIMA = 13, 4
#: Odd factors, each of which puts the hashes of shingles into an order of its own.
ORDERS = np.random.default_rng(5).integers(1 << 31, size=(BANDS, BAND_MINIMA), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
MIX = np.uint64(0x9E3779B97F4A7C15)
#: Characters of a shingle. One starts at every character that has enough after it; a shorter line is one shingle.
SHINGLE_CHARS = 5
#: Lines of nothing else are blank and always stay; at the ends of other lines these do not count.
BLANKS = " \t\r\x0b\x0c\xa0\u3000"
#: Shingles of a line are also drawn as so many 64-bit words, to rule out most unlike pairs at once.
DRAWN_WORDS = 8
DRAWN = [f"drawn{i}" for i in range(DRAWN_WORDS)]
#: Lines that are hashed or compared at a time, and about how many characters they may have together.
BLOCK_ROWS, BLOCK_CHARS = 1 << 10, 1 << 15
FILTER_WORDS = 1 << 17


def lines_of(docs: DataFrame) -> DataFrame:
    """``(row, doc_id, line_no, node, line)`` for every line that is not blank.

    ``row`` names a row by its id and text, ``node`` a line by its letters in lower case.
    """
    # the key is made before the lines are cut, or it would hash the whole text again for each of them
    keyed = docs.select(row_key().alias("row"), "doc_id", "text")
    lines = keyed.select("row", "doc_id", F.posexplode(F.split("text", "\n", -1)).alias("line_no", "line"))
    lines = lines.withColumn("line", F.lower(F.btrim("line", F.lit(BLANKS)))).where("line != ''")
    return lines.select("row", "doc_id", "line_no", F.xxhash64("line").alias("node"), "line")


def end_buckets() -> Column:
    """Buckets of a ``line`` of 8 or 9 characters: its first and its last 8.

    Lines of 8 and 9 characters are alike if one is the other with a character at an end. They have
    too few windows to be brought together by those alone.
    """
    ends = F.array(F.xxhash64(F.substring("line", 1, 8)), F.xxhash64(F.substring("line", -8, 8)))
    return F.when(F.length("line").between(8, 9), ends).otherwise(F.array().cast("array<bigint>"))


def row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def blocks(*columns: list[str]) -> Iterator[slice]:
    """The rows in parts of bounded size; a very long line is a part of its own."""
    start = size = 0
    for i, row in enumerate(zip(*columns)):
        chars = sum(map(len, row))
        if i > start and (size + chars > BLOCK_CHARS or i - start == BLOCK_ROWS):
            yield slice(start, i)
            start, size = i, 0
        size += chars
    if columns[0]:
        yield slice(start, len(columns[0]))


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * MIX
    return h ^ (h >> np.uint64(29))


def shingle_hashes(lines: list[str], chars: int = SHINGLE_CHARS) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the shingles of every line, one line after another, and the number of shingles of each."""
    lines = [line.ljust(chars, "\n") for line in lines]  # no line has a line end of its own
    codes = np.frombuffer("".join(lines).encode("utf-32-le"), "<u4").astype(np.uint64)
    lengths = np.fromiter(map(len, lines), np.int64, len(lines))
    starts = np.ones(len(codes), bool)
    starts[(lengths.cumsum()[:, None] - np.arange(1, chars)).ravel()] = False
    count = len(codes) - chars + 1
    h = codes[:count]
    for k in range(1, chars):
        h = h * MIX + codes[k:count + k]
    return mixed(h[starts[:count]]), lengths - chars + 1


def signatures(lines: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each line its number of shingles, its picture and its buckets.

    In the picture every shingle sets one bit of ``DRAWN_WORDS`` 64-bit words.
    """
    h, sizes = shingle_hashes(lines)
    drawn = np.zeros((len(lines), 64 * DRAWN_WORDS), np.uint8)
    drawn[np.repeat(np.arange(len(lines)), sizes), h % np.uint64(64 * DRAWN_WORDS)] = 1
    drawn = np.packbits(drawn, axis=1).view(np.uint64)
    h, windows = shingle_hashes(lines, WINDOW_CHARS)
    first = windows.cumsum() - windows
    buckets, short = [], (h >> np.uint64(32)).astype(np.uint32)
    ordered = np.empty_like(short)
    for band, orders in enumerate(ORDERS):
        key = np.full(len(lines), band, np.uint64)
        for order in orders:
            np.multiply(short, order, out=ordered)
            key = mixed(key + np.minimum.reduceat(ordered, first))
        buckets.append(key)
    return sizes, drawn, np.stack(buckets, 1)


def signed_lines(lines: DataFrame) -> DataFrame:
    """``lines`` with ``size``, ``drawn0`` and so on and ``buckets`` in place of ``line``."""
    placed = lines.drop("line").schema
    names = placed.names

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("line").to_pylist()
            for part in blocks(texts):
                sizes, drawn, buckets = signatures(texts[part])
                lists = pa.ListArray.from_arrays(np.arange(0, buckets.size + 1, BANDS, dtype=np.int32), pa.array(buckets.ravel().view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c)[part.start:part.stop] for c in names), pa.array(sizes), *(pa.array(d.view(np.int64)) for d in drawn.T.copy()), lists],
                    names=[*names, "size", *DRAWN, "buckets"])

    kinds = [*(f"{name} {placed[name].dataType.simpleString()}" for name in names), "size long", *(f"{d} long" for d in DRAWN), "buckets array<long>"]
    return lines.mapInArrow(sign, ", ".join(kinds))


def likely_in(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """``rows`` whose ``column`` is in ``keys``, and few others, without moving them.

    The keys set bits in a table of at most FILTER_WORDS words, whatever their number, which is
    small enough to be sent to every task. More keys only let more other rows through.
    """
    word = F.pmod(column, F.lit(FILTER_WORDS))
    bit = F.expr(f"shiftleft(1L, cast(pmod(shiftright({column}, 20), 64) as int))")
    words = keys.groupBy(word.alias("filter_word")).agg(F.bit_or(bit).alias("filter_bits"))
    marked = rows.withColumns({"own_word": word, "own_bit": bit})
    joined = marked.join(F.broadcast(words), F.col("own_word") == F.col("filter_word"))
    return joined.where(F.col("filter_bits").bitwiseAND(F.col("own_bit")) != 0).select(*rows.columns)


def may_be_alike(similarity: float) -> Column:
    """False only for a line and a hub whose similarity is below ``similarity``.

    Pictures of two sets differ in at most as many bits as the sets differ in shingles, and sets
    of a given similarity differ in at most a fixed share of their shingles.
    """
    differing = sum((F.bit_count(F.col(d).bitwiseXOR(F.col(f"hub_{d}"))) for d in DRAWN), F.lit(0))
    return differing <= (F.col("size") + F.col("hub_size")) * ((1 - similarity) / (1 + similarity)) + 1e-6


def similarities(left: list[str], right: list[str]) -> np.ndarray:
    """The Jaccard similarity of the shingle sets of each pair of lines, for up to ``BLOCK_ROWS`` pairs."""
    sets = []
    for lines in (left, right):
        h, sizes = shingle_hashes(lines)
        # the pair's number replaces the first ten bits, so one sorted array holds the sets of all pairs
        keys = np.sort(h >> np.uint64(10) | np.repeat(np.arange(len(lines), dtype=np.uint64) << np.uint64(54), sizes))
        sets.append(keys[np.append(True, keys[1:] != keys[:-1])])
    both = np.sort(np.concatenate(sets))
    common, *own = (np.bincount((keys >> np.uint64(54)).astype(np.int64), minlength=len(left)) for keys in (both[1:][both[1:] == both[:-1]], *sets))
    return common / (own[0] + own[1] - common)


def alike(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Those of ``pairs(a, b)`` whose lines have at least that Jaccard similarity.

    ``texts`` has a line's ``node``, size, picture and ``line``. Pictures rule out most unlike
    pairs before the lines are brought together.
    """
    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (batch.column(c).to_pylist() for c in ("line_a", "line_b"))
            keep = [similarities(left[part], right[part]) >= similarity - 1e-9 for part in blocks(left, right)]
            if keep:
                yield batch.select(["a", "b"]).filter(pa.array(np.concatenate(keep)))

    pictures = texts.select(F.col("node").alias("a"), "size", *DRAWN)
    hubs = texts.select(F.col("node").alias("b"), *(F.col(c).alias(f"hub_{c}") for c in ("size", *DRAWN)))
    likely = pairs.distinct().join(pictures, "a").join(hubs, "b").where(may_be_alike(similarity)).select("a", "b")
    likely = materialised(likely, "likely_pairs")
    sides = [likely_in(texts.select(F.col("node").alias(c), F.col("line").alias(f"line_{c}")), likely, c) for c in ("a", "b")]
    return likely.join(sides[0], "a").join(sides[1], "b").mapInArrow(near, "a long, b long")


def similar_lines(buckets: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """``(node, component)`` of the lines that share a bucket and are alike.

    ``buckets`` has a line's ``node`` for each ``bucket`` it is in; ``texts`` is as in :func:`alike`.
    First every line is compared with the first and the last one of its buckets, which joins most of
    a group of copies. Then the lines outside the largest component of a bucket are compared with
    all others of it that are not in their component. So every two lines of a bucket are joined or
    have been compared, while a large group of copies costs few comparisons per member.
    """
    ends = buckets.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high"))
    near = buckets.join(ends, "bucket").select("node", F.explode(F.array("low", "high")).alias("end")).where("node != end")
    links = alike(near.select(F.greatest("node", "end").alias("a"), F.least("node", "end").alias("b")), texts, similarity)
    groups = materialised(components(links), "line_groups")

    placed = buckets.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    counts = placed.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    largest = counts.groupBy("bucket").agg(F.max(F.struct("n", "component")).alias("top"), F.sum("n").alias("lines"), F.count("*").alias("parts"))
    # the lines of a bucket of two have been compared
    largest = largest.where("parts > 1 and lines > 2").select("bucket", F.col("top.component").alias("largest"))
    waiting = placed.join(largest, "bucket").join(texts.select("node", "size", *DRAWN), "node")
    waiting = materialised(waiting, "waiting_lines")
    if waiting.isEmpty():
        return groups
    hubs = waiting.where("component != largest").select("bucket", *(F.col(c).alias(f"hub_{c}") for c in ("node", "component", "size", *DRAWN)))
    # of two lines outside the largest component, only the later one is compared with the earlier one
    unjoined = (F.col("component") != F.col("hub_component")) & ((F.col("component") == F.col("largest")) | (F.col("node") > F.col("hub_node")))
    pairs = waiting.withColumnRenamed("bucket", "own_bucket").join(hubs, (F.col("own_bucket") == F.col("bucket")) & unjoined & may_be_alike(similarity))
    links = alike(pairs.select(F.col("node").alias("a"), F.col("hub_node").alias("b")), texts, similarity)
    return materialised(components(links.unionByName(groups.select(F.col("node").alias("a"), F.col("component").alias("b")))), "line_groups")


def repeated_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The lines of ``docs(doc_id, text)`` that repeat an earlier one: ``(row, removed)``.

    ``removed`` holds line numbers from 0. Earlier means a smaller ``doc_id`` (null first), then
    the place in the text. Blank lines are never repeated lines. A line of any length is judged
    whole; one task must be able to hold it.
    """
    lines = lines_of(docs)
    signed = signed_lines(lines.withColumn("ends", end_buckets())).withColumn("buckets", F.concat("buckets", "ends")).drop("ends")
    signed = materialised(signed, "signed_lines")
    # copies of a line go into its buckets once, and nothing but its node goes with it
    banded = signed.select("node", "buckets").distinct().select("node", F.explode("buckets").alias("bucket"))
    own = W.partitionBy("bucket")
    shared = banded.withColumns({"low": F.min("node").over(own), "high": F.max("node").over(own)}).where("low != high")
    buckets = materialised(shared.select("node", "bucket"), "line_buckets")
    grouped = materialised(buckets.select("node").distinct(), "grouped_lines")
    pictures = likely_in(signed.select("node", "size", *DRAWN), grouped, "node").distinct()
    texts = likely_in(lines.select("node", "line"), grouped, "node").groupBy("node").agg(F.first("line").alias("line"))
    texts = materialised(texts.join(grouped, "node").join(pictures, "node"), "line_texts")
    groups = similar_lines(buckets, texts, similarity)

    repeated = signed.groupBy("node").count().where("count > 1").select("node", F.col("node").alias("component"))
    grouped = materialised(groups.unionByName(repeated.join(groups, "node", "left_anti")), "repeated_lines")
    copies = likely_in(signed.select("row", "doc_id", "line_no", "node"), grouped, "node").join(grouped, "node")
    copies = materialised(copies.select("component", F.struct("doc_id", "row", "line_no").alias("place")), "line_copies")
    kept = copies.groupBy("component").agg(F.min("place").alias("kept")).select("kept.row", "kept.line_no")
    # joined by place, not by component, of which one may hold a large share of all lines
    return copies.select("place.row", "place.line_no").join(kept, ["row", "line_no"], "left_anti").groupBy("row").agg(
        F.collect_set("line_no").alias("removed"))


def drop_repeated_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` whose ``text`` has lost the lines that repeat an earlier line of any document.

    All rows and other columns stay. A text all of whose lines go becomes empty, a null text stays
    null, and rows with equal id and text keep the same lines.
    """
    removed = repeated_lines(docs.select("doc_id", "text"), similarity).withColumnRenamed("row", "removed_row")
    joined = docs.select(F.struct("*").alias("doc"), row_key().alias("own_row")).join(removed, F.col("own_row") == F.col("removed_row"), "left")
    lines = F.split("doc.text", "\n", -1)
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "removed")
    text = F.when(F.col("removed").isNull(), F.col("doc.text")).otherwise(
        F.array_join(F.flatten(F.transform(F.array(lines), lambda own: F.transform(kept, lambda i: F.get(own, i)))), "\n"))
    return joined.select(*(text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns))


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without its repeated lines."""
    return drop_repeated_lines(documents(spark, data_dir, "doc_id", "text"))
