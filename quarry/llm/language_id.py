"""Language identification with a blended-spectrum string kernel.

Two texts are compared by the byte n-grams of one to three bytes that are present in both,
normalised by how many each has. A few labelled texts per language serve as Nyström landmarks;
one-versus-rest ridge regression on the mapped kernel gives a score per language. Texts are
scored in batches, as products of the presence matrix with the landmarks and their weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from quarry.llm.common import documents, small_batches

#: Codes of 3-byte grams start at 0, of 2-byte grams at 2**24, of single bytes after those.
PAIRS_AT, SINGLES_AT, CODES = 2**24, 2**24 + 2**16, 2**24 + 2**16 + 2**8
UNDETERMINED = "und"
BLOCK_BYTES, BLOCK_TEXTS = 1 << 20, 256
#: Lower-case letters and all bytes beyond ASCII as they are, digits as zero bytes, all others as blanks.
SPELLED = bytes(b if b >= 128 or chr(b).islower() else 0 if chr(b).isdigit() else 32 for b in range(256))


def gram_codes(raw: np.ndarray) -> list[np.ndarray]:
    """Codes of the n-grams that start at each byte, for each length."""
    wide = raw.astype(np.int32)
    pairs = (wide[:-1] << 8) | wide[1:]
    return [(pairs[:-1] << 8) | wide[2:], pairs + PAIRS_AT, wide + SINGLES_AT]


def text_grams(text: str) -> np.ndarray:
    """The distinct n-gram codes of a text, in lower case; n-grams with a zero byte are left out."""
    raw = np.frombuffer(text.lower().encode() + b"\0\0", np.uint8)
    clear = raw != 0
    triples, pairs, singles = gram_codes(raw)
    whole = [triples[clear[:-2] & clear[1:-1] & clear[2:]], pairs[clear[:-1] & clear[1:]], singles[clear]]
    return np.unique(np.concatenate(whole)).astype(np.int32)


@dataclass
class LanguageModel:
    """Landmarks and weights. ``vocabulary`` holds the n-gram codes that some landmarks share."""

    languages: list[str]
    vocabulary: np.ndarray
    landmarks: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def __post_init__(self) -> None:
        self.column = self.known = None

    def presence(self, texts: list[str]) -> np.ndarray:
        """Which n-grams of the vocabulary each text has, as a 0/1 matrix."""
        if self.column is None:  # built once per worker; the last column takes all other n-grams
            self.column = np.full(CODES, len(self.vocabulary), np.int16)
            self.column[self.vocabulary] = np.arange(len(self.vocabulary), dtype=np.int16)
        out = np.zeros((len(texts), len(self.vocabulary) + 1), np.float32)
        encoded = [t.lower().encode() + b"\0\0" for t in texts]
        raw = np.frombuffer(b"".join(encoded), np.uint8)
        owner = np.repeat(np.arange(len(texts), dtype=np.int32), [len(e) for e in encoded])
        for at in range(0, len(raw), BLOCK_BYTES):  # two more bytes: n-grams across the cut
            block = raw[at:at + BLOCK_BYTES + 2]
            if len(block) < 3:
                break
            for codes in gram_codes(block):
                out[owner[at:at + len(codes)], self.column[codes]] = 1
        return out[:, :-1]

    def familiarity(self, text: str | None) -> float:
        """Share of the text's letters that stand between the same neighbours in some landmark.

        Unlike the scores, which only rank the languages, it is low for text in none of them. Letters
        beside a digit do not count. It is 0 for a text that is null or has no letter, and 1 if no letter counts.
        """
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return 0.0
        if self.known is None:
            self.known = np.zeros(CODES, bool)
            self.known[self.vocabulary] = True
        raw = np.frombuffer(b" " + text.lower().encode().translate(SPELLED) + b" ", np.uint8)
        familiar = letters = 0
        for at in range(0, len(raw) - 2, BLOCK_BYTES):
            block = raw[at:at + BLOCK_BYTES + 2]
            counted = (block[1:-1] > 32) & (block[:-2] != 0) & (block[2:] != 0)
            familiar += int(self.known[gram_codes(block)[0][counted]].sum())
            letters += int(counted.sum())
        return familiar / letters if letters else 1.0

    def scores(self, texts: list[str]) -> np.ndarray:
        """One row per text, one column per language, values from 0 to 1."""
        present = self.presence(texts)
        kernel = normalised(present @ self.landmarks.T, present.sum(1), self.landmarks.sum(1))
        return np.clip(kernel @ self.weights + self.offsets, 0, 1)

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The best language and its score; ``und`` and 0 for a text that is null or has no letter."""
        best, score = [UNDETERMINED] * len(texts), [0.0] * len(texts)
        rows = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))] if self.languages else []
        block: list[int] = []
        size = 0
        for n, i in enumerate(rows):
            block.append(i)
            size += len(texts[i])
            if len(block) == BLOCK_TEXTS or size >= BLOCK_BYTES or n == len(rows) - 1:
                found = self.scores([texts[j] for j in block])
                for j, k, s in zip(block, found.argmax(1).tolist(), found.max(1).tolist()):
                    best[j], score[j] = self.languages[k], s
                block, size = [], 0
        return best, score


def normalised(shared: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Shared n-grams over the geometric mean of both sides' n-grams."""
    return shared / np.sqrt(np.maximum(np.outer(left, right), 1))


def fit(examples: DataFrame, rows_per_language: int = 250, landmarks_per_language: int = 50,
        vocabulary_size: int = 12_000, ridge: float = 1e-2) -> LanguageModel:
    """Fit on ``examples(doc_id, text, lang)``; rows with a null in any of the three are not used.

    The fit takes at most ``rows_per_language`` examples of each language, chosen by a hash of
    their ids. Only their distinct n-grams reach the driver, not their texts. The kernel compares the
    ``vocabulary_size`` n-grams (at most 32,766) that most landmarks have.
    """
    known = examples.where("doc_id is not null and text is not null and lang is not null")
    order = W.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = known.select("doc_id", "lang").withColumn("n", F.row_number().over(order)).where(F.col("n") <= rows_per_language)
    ids = [r.doc_id for r in chosen.select("doc_id").collect()]

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                found = text_grams(batch.column("text")[i].as_py()).tobytes()
                row = batch.slice(i, 1)
                yield pa.RecordBatch.from_arrays([row.column("doc_id").cast(pa.string()), row.column("lang"), pa.array([found])],
                                                 names=["doc_id", "lang", "grams"])

    sample = known.where(F.col("doc_id").isin(ids)).select("doc_id", "lang", "text")
    rows = sorted((r.lang, r.doc_id, bytes(r.grams)) for r in
                  sample.mapInArrow(grams, "doc_id string, lang string, grams binary").collect())
    languages = sorted({lang for lang, _, _ in rows})
    if not languages:
        return LanguageModel([], np.empty(0, np.int32), np.empty((0, 0)), np.empty((0, 0)), np.empty(0))
    sets = [np.frombuffer(g, np.int32) for _, _, g in rows]
    label = np.array([languages.index(lang) for lang, _, _ in rows])
    marks = np.concatenate([np.flatnonzero(label == k)[:landmarks_per_language] for k in range(len(languages))])
    codes, seen = np.unique(np.concatenate([sets[i] for i in marks]), return_counts=True)
    vocabulary = np.sort(codes[np.lexsort((codes, -seen))][:min(vocabulary_size, 2**15 - 2)])
    present = np.zeros((len(sets), len(vocabulary)), np.float32)
    for i, s in enumerate(sets):
        present[i, np.isin(vocabulary, s)] = 1
    size = present.sum(1)
    kernel = normalised(present @ present[marks].T, size, size[marks]).astype(float)
    values, vectors = np.linalg.eigh(kernel[marks])
    kept = values > 1e-6 * values.max()
    to_features = vectors[:, kept] / np.sqrt(values[kept])
    features = kernel @ to_features
    target = np.eye(len(languages))[label]
    centre, base = features.mean(0), target.mean(0)
    x = features - centre
    solved = np.linalg.solve(x.T @ x + ridge * len(x) * np.eye(x.shape[1]) / x.shape[1], x.T @ (target - base))
    return LanguageModel(languages, vocabulary, present[marks], (to_features @ solved).astype(np.float32),
                         (base - centre @ solved).astype(np.float32))


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs(doc_id, text)`` to ``(doc_id, lang_pred, score)``, one row per row, from the text alone."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            best, score = shared.value.predict(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(best, pa.string()), pa.array(score, pa.float64())],
                                             names=["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")


def drop_unrecognised(docs: DataFrame, model: LanguageModel, min_familiarity: float) -> DataFrame:
    """``docs`` without the rows whose text has no letter or is less familiar than ``min_familiarity``.

    In the rows that stay, ``lang`` is the language of the text, whatever label the document came with.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            familiar = map(shared.value.familiarity, batch.column("text").to_pylist())
            kept = batch.filter(pa.array([f > 0 and f >= min_familiarity for f in familiar], pa.bool_()))
            found, _ = shared.value.predict(kept.column("text").to_pylist())
            at = kept.schema.get_field_index("lang")
            yield kept.set_column(at, kept.schema.field(at), pa.array(found, kept.schema.field(at).type))

    return docs.mapInArrow(keep, docs.schema)


def held_out() -> Column:
    """Documents kept away from the fit: one in five, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, predicted from its whole text."""
    docs = documents(spark, data_dir, "doc_id", "text", "lang")
    model = fit(docs.where(~held_out()))
    return predict_languages(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
