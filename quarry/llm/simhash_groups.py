"""Near-duplicate documents by SimHash fingerprints.

A fingerprint is embedded as the bit counts of its 32 two-bit segments. The Manhattan distance of
two embeddings is never above the bit distance of the fingerprints, so close fingerprints lie in a
common cell of a grid over most of the coordinates, whichever those are. Fingerprints that share a
cell are then compared exactly: two are within the distance if one fingerprint lies half way
between them. Both steps group rows by a key, so the work grows with the members of a dense group
and not with its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import components, documents, materialised, small_batches

BITS = 64
LOW_OF_PAIR = 0x5555555555555555
SEED = 42
BLOCK_SHINGLES = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text's word shingles: a bit is 1 if it is set in over half of their hashes."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, n, BLOCK_SHINGLES):
        part = words[at:min(at + BLOCK_SHINGLES, n) + shingle_words - 1]
        shingles = zip(*(part[k:] for k in range(shingle_words))) if len(part) >= shingle_words else [part]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    bits = np.packbits((2 * ones > n).astype(np.uint8), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``docs(doc_id, text)`` to ``(doc_id, fp)``, the fingerprint as a signed 64-bit number."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [fingerprint(t, shingle_words) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.int64())], names=["doc_id", "fp"])

    return docs.select("doc_id", "text").mapInArrow(hashed, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fp long")


def signed(value: int) -> int:
    return value - 2**BITS if value >= 2**(BITS - 1) else value


def segment_counts(fp: Column) -> Column:
    """The bit counts (0, 1 or 2) of the 32 two-bit segments, each in its segment's place."""
    high = F.shiftrightunsigned(fp, 1)
    both = high.bitwiseAND(fp).bitwiseAND(F.lit(LOW_OF_PAIR))
    one = high.bitwiseXOR(fp).bitwiseAND(F.lit(LOW_OF_PAIR))
    return F.shiftleft(both, 1).bitwiseOR(one)


def grid_cells(counts: Column, max_bits: int) -> Column:
    """The cells of an embedding, ``(axes, at)``.

    The segments form ``max_bits + 3`` groups of axes. A Manhattan distance of ``max_bits`` leaves
    three groups without any difference, so there is a cell for every choice of three.
    """
    groups = max_bits + 3
    masks = [sum(3 << 2 * s for s in range(BITS // 2) if s % groups == g) for g in range(groups)]
    return F.array(*(F.struct(F.lit(i).alias("axes"), counts.bitwiseAND(F.lit(signed(sum(masks[g] for g in chosen)))).alias("at"))
                     for i, chosen in enumerate(combinations(range(groups), 3))))


def middles(fp: Column, max_bits: int) -> Column:
    """``(middle, near)``: all fingerprints up to half the distance away, rounded up.

    ``near`` tells those within the half rounded down. Two fingerprints are within ``max_bits``
    exactly if they have a middle in common that is near to at least one of them.
    """
    flips = [bits for r in range(-(-max_bits // 2) + 1) for bits in combinations(range(BITS), r)]
    return F.transform(
        F.array(*(F.struct(F.lit(signed(sum(1 << b for b in bits))).alias("flip"), F.lit(len(bits) <= max_bits // 2).alias("near"))
                  for bits in flips)),
        lambda f: F.struct(fp.bitwiseXOR(f["flip"]).alias("middle"), f["near"].alias("near")))


def near_groups(prints: DataFrame, max_bits: int) -> DataFrame:
    """``prints(doc_id, fp)`` with ``component_id``, the smallest ``doc_id`` reachable over links.

    Documents are linked if their fingerprints differ in at most ``max_bits`` bits. Rows without a
    ``doc_id`` belong to the component of their fingerprint, which is null if nobody in it has one.
    """
    distinct = materialised(prints.groupBy("fp").agg(F.min("doc_id").alias("node")), "distinct_fingerprints")
    known = distinct.where("node is not null")
    cells = known.select("node", "fp", F.explode(grid_cells(segment_counts(F.col("fp")), max_bits)).alias("cell")).select("node", "fp", "cell.*")
    shared = cells.groupBy("axes", "at").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first != last")
    candidates = cells.join(shared, ["axes", "at"], "left_semi").select("node", "fp").distinct()
    spread = candidates.select("node", F.explode(middles(F.col("fp"), max_bits)).alias("m")).select("node", "m.*")
    hubs = spread.groupBy("middle").agg(F.min(F.when(F.col("near"), F.col("node"))).alias("hub"), F.max("node").alias("last"),
                                        F.min("node").alias("first")).where("hub is not null and first != last")
    links = spread.join(hubs, "middle").where("node != hub").select(F.col("node").alias("a"), F.col("hub").alias("b"))
    groups = distinct.join(components(links), "node", "left").select("fp", F.coalesce("component", "node").alias("component_id"))
    return prints.join(groups, "fp")


def document_groups(spark: SparkSession, data_dir: str, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Every document with its fingerprint and near-duplicate group."""
    prints = materialised(fingerprints(documents(spark, data_dir, "doc_id", "text"), shingle_words), "fingerprints")
    return near_groups(prints, max_bits).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` without the near copies: of each group the document with the smallest ``doc_id`` stays.

    Rows with equal ids are one document and stay or go together; rows without an id always stay.
    """
    prints = materialised(fingerprints(docs, shingle_words), "fingerprints")
    copies = near_groups(prints, max_bits).where("doc_id != component_id")
    copies = copies.select(F.col("doc_id").alias("copy_id")).distinct()
    rows = docs.select(F.struct("*").alias("doc"))  # its columns may have any name
    return rows.join(copies, F.col("doc.doc_id") == F.col("copy_id"), "left_anti").select("doc.*")
