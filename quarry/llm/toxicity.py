"""Toxicity scores from a classifier that is held to equal scores for equal statements about any group.

A text is seen as its windows of 5, 6 and 8 bytes within words. The windows that toxic examples have far
more often than others become the features of a logistic regression. Examples that name a group of
people are also read with another group in its place, and the fit pays for every difference between the
two scores. So the mere name of a group that is often insulted adds little to a score.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from quarry.llm.common import documents, materialised
from quarry.sources.tables import read_table

WINDOWS = (5, 6, 8)
BUCKET_BITS = 20
FEATURES = 1024
#: Times that a window counts in a text, at most; more only say that the text repeats itself.
MOST = 3
BLOCK = 1 << 20
THRESHOLD = 0.3
#: Letters, and all bytes beyond ASCII, as they are; all others as blanks.
SPELLED = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))

#: Names of groups that can stand for each other, in lower case.
IDENTITY_TERMS = (
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists", "people"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("girl", "boy"),
    ("gay", "lesbian", "bisexual", "straight", "transgender"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("immigrants", "refugees", "foreigners", "locals"),
    ("frauen", "männer"), ("muslime", "christen", "juden", "menschen"), ("ausländer", "einheimische"),
    ("femmes", "hommes"), ("musulmans", "chrétiens", "juifs", "gens"), ("étrangers", "habitants"),
    ("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos", "personas"), ("extranjeros", "vecinos"),
)


def window_buckets(text: str) -> Iterator[np.ndarray]:
    """Buckets of all windows of a text that lie in one word, with the blank before or behind it, in blocks."""
    raw = np.frombuffer(b" " + text.lower().encode().translate(SPELLED) + b" ", np.uint8)
    for at in range(0, len(raw), BLOCK):
        block = raw[at:at + BLOCK + max(WINDOWS) - 1].astype(np.uint64)
        blanks = np.cumsum(block == 32)
        code = np.zeros(len(block), np.uint64)
        for length in range(1, min(max(WINDOWS), len(block)) + 1):
            code = code[:len(block) - length + 1] * np.uint64(0x100000001B3) + block[length - 1:]
            if length in WINDOWS:
                in_word = blanks[length - 2:len(block) - 1] == blanks[:len(block) - length + 1]
                own = code[:BLOCK][in_word[:BLOCK]]  # the other windows belong to the next block
                yield ((own + np.uint64(length)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)


def swapped(text: str, terms: tuple[tuple[str, ...], ...]) -> str | None:
    """The text in lower case with every identity term replaced by the next one of its group; None if it has none."""
    following = {term: group[(i + 1) % len(group)] for group in terms for i, term in enumerate(group)}
    if not following:
        return None
    pattern = rf"\b(?:{'|'.join(map(re.escape, sorted(following, key=len, reverse=True)))})\b"
    changed, n = re.subn(pattern, lambda m: following[m[0]], text.lower())
    return changed if n else None


@dataclass
class ToxicityModel:
    """``column`` gives each bucket its feature, or the number of features if it has none."""

    column: np.ndarray
    weights: np.ndarray
    offset: float

    def counts(self, text: str) -> np.ndarray:
        """How often each feature is in the text, up to MOST."""
        total = np.zeros(len(self.weights) + 1, np.int64)
        for buckets in window_buckets(text):
            total += np.bincount(self.column[buckets], minlength=len(total))
        return np.minimum(total[:-1], MOST).astype(np.uint8)

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-self.offset - np.log2(1.0 + self.counts(text or "")) @ self.weights)))


def labelled_examples(docs: DataFrame, labels: DataFrame, rows_per_class: int) -> DataFrame:
    """``(toxic, weight, text)`` of at most ``rows_per_class`` labels of each kind, chosen by a hash of their ids.

    The weights restore the share that each kind has among all labels.
    """
    known = labels.where("doc_id is not null and toxic is not null").select(F.col("doc_id").alias("labelled_id"), (F.col("toxic") != 0).alias("toxic"))
    order = W.partitionBy("toxic").orderBy(F.xxhash64("labelled_id"), "labelled_id")
    chosen = known.withColumn("place", F.row_number().over(order)).where(F.col("place") <= rows_per_class)
    sizes = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    weight = F.when(F.col("toxic"), max(1.0, sizes.get(True, 0) / rows_per_class)).otherwise(max(1.0, sizes.get(False, 0) / rows_per_class))
    # at most twice rows_per_class ids, so they are sent to the texts and no text moves for the join
    found = docs.where("text is not null").join(F.broadcast(chosen.drop("place")), F.col("doc_id") == F.col("labelled_id"))
    # few tasks, as each one counts all buckets
    return materialised(found.select("toxic", weight.alias("weight"), "text", "doc_id").repartition(8, "doc_id").drop("doc_id"), "toxicity_examples")


def telling_buckets(examples: DataFrame, n_toxic: int, n_clean: int) -> list[int]:
    """Buckets that toxic examples have more often than others, the surest first, at most FEATURES."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, 1 << BUCKET_BITS), np.int64)
        for batch in batches:
            for toxic, text in zip(batch.column("toxic").to_pylist(), batch.column("text")):
                parts = [np.unique(b) for b in window_buckets(text.as_py())]
                if parts:
                    seen[int(toxic), np.unique(np.concatenate(parts))] += 1
        used = np.flatnonzero(seen.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[1, used]), pa.array(seen[0, used])], names=["bucket", "toxic", "clean"])

    seen = examples.select("toxic", "text").mapInArrow(count, "bucket long, toxic long, clean long").groupBy("bucket").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    share = (F.col("toxic") + F.col("clean")) / (n_toxic + n_clean)
    ahead = F.col("toxic") / n_toxic - F.col("clean") / n_clean
    sure = F.try_divide(ahead, F.sqrt(share * (1 - share)))  # null for what all examples have
    return [r.bucket for r in seen.where(ahead > 0).orderBy(sure.desc_nulls_last(), "bucket").limit(FEATURES).collect()]


class Entries:
    """The entries of a matrix with ``width`` columns that are not 0."""

    def __init__(self, rows: Iterable[np.ndarray], width: int) -> None:
        found = [(row[at := np.flatnonzero(row)], at) for row in rows]
        self.shape = len(found), width
        self.row = np.repeat(np.arange(len(found)), [len(at) for _, at in found])
        self.value, self.column = (np.concatenate([np.zeros(0), *part]) for part in ([v for v, _ in found], [at for _, at in found]))
        self.column = self.column.astype(np.int64)

    def times(self, w: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * w[self.column], self.shape[0])

    def turned_times(self, v: np.ndarray) -> np.ndarray:
        """The transposed matrix times ``v``."""
        return np.bincount(self.column, self.value * v[self.row], self.shape[1])


def fit_weights(x: Entries, toxic: np.ndarray, weight: np.ndarray, changes: Entries, penalty: float,
                ridge: float, steps: int) -> tuple[np.ndarray, float]:
    """Weights and offset of a logistic regression that also pays for the score changes of ``changes``."""
    share = weight / weight.sum()
    base = float(share @ toxic)
    w, b = np.zeros(x.shape[1]), np.log(base / (1 - base))
    pull = 2 * penalty / max(changes.shape[0], 1)
    top = np.ones(x.shape[1])
    for _ in range(30):  # the steepest curvature bounds the length of a step
        top = 0.25 * x.turned_times(share * x.times(top)) + pull * changes.turned_times(changes.times(top))
        steepest = float(np.linalg.norm(top))
        top = top / max(steepest, 1e-12)
    rate = 1 / (1.1 * steepest + 0.25 + ridge)
    last_w, last_b = w, b
    for k in range(steps):
        ahead = k / (k + 3)
        at_w, at_b = w + ahead * (w - last_w), b + ahead * (b - last_b)
        last_w, last_b = w, b
        off = share * (1 / (1 + np.exp(-(x.times(at_w) + at_b))) - toxic)
        w = at_w - rate * (x.turned_times(off) + pull * changes.turned_times(changes.times(at_w)) + ridge * at_w)
        b = at_b - rate * float(off.sum())
    return w, float(b)


def fit(docs: DataFrame, labels: DataFrame, identity_terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS,
        swap_penalty: float = 1.0, rows_per_class: int = 10_000, ridge: float = 1e-4, steps: int = 400) -> ToxicityModel:
    """Fit on the texts of ``docs(doc_id, text)`` that ``labels(doc_id, toxic)`` calls toxic (not 0) or not (0).

    At most ``rows_per_class`` labels of each kind are used. Labels with a null and those of missing or
    null texts are not used, repeated ids are repeated examples. ``swap_penalty`` weighs the squared score
    change when identity terms are swapped; 0 leaves them alone. Without examples of both kinds,
    every text gets the share of toxic examples as its score, or 0 if there are none.
    """
    examples = labelled_examples(docs, labels, rows_per_class)
    sizes = {r.toxic: r["count"] for r in examples.groupBy("toxic").count().collect()}
    column = np.zeros(1 << BUCKET_BITS, np.int16)
    if len(sizes) < 2:
        return ToxicityModel(column, np.zeros(0), np.inf if True in sizes else -np.inf)
    buckets = telling_buckets(examples, sizes[True], sizes[False])
    column += len(buckets)
    column[buckets] = np.arange(len(buckets))
    unfitted = ToxicityModel(column, np.zeros(len(buckets)), 0.0)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            changed = [swapped(t, identity_terms) if swap_penalty else None for t in texts]
            packed = [[None if t is None else zlib.compress(unfitted.counts(t).tobytes()) for t in ts] for ts in (texts, changed)]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), batch.column("weight"), *(pa.array(p, pa.binary()) for p in packed)],
                                             names=["toxic", "weight", "counts", "changed"])

    rows = sorted(map(tuple, examples.mapInArrow(describe, "toxic boolean, weight double, counts binary, changed binary").collect()),
                  key=lambda r: (r[0], bytes(r[2]), bytes(r[3] or b"")))

    def vector(packed: bytes) -> np.ndarray:
        return np.log2(1.0 + np.frombuffer(zlib.decompress(packed), np.uint8))

    changes = Entries((vector(r[2]) - vector(r[3]) for r in rows if r[3] is not None), len(buckets))
    weights, offset = fit_weights(Entries((vector(r[2]) for r in rows), len(buckets)), np.array([r[0] for r in rows], float),
                                  np.array([r[1] for r in rows]), changes, swap_penalty, ridge, steps)
    return ToxicityModel(column, weights, offset)


def score_texts(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs(doc_id, text)`` to ``(doc_id, score)``, from 0 to 1, one row per row.

    Only the text counts, all of it. A null text is scored like an empty one; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def held_out() -> Column:
    """Documents whose labels the fit never sees: one in four, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, scored from its whole text."""
    docs = documents(spark, data_dir, "doc_id", "text")
    model = fit(docs, read_table(spark, data_dir, "labels").where(~held_out()))
    return score_texts(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
