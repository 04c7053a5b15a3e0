"""Token counts of whole texts under a byte-level BPE vocabulary with word ends.

Texts are cut into pre-tokens; the pre-tokens not seen before in a task are merged together:
their symbols lie in one ragged numpy array, and in every step each word applies its pair of
lowest rank at all its places at once. What is left when no pair has a rank is the word's count.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import documents

NO_RANK = np.iinfo(np.int64).max
#: Known words kept per worker before the memory is started anew.
MEMORY_WORDS = 1_000_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes take 256, 257, ... in order.
    """
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in own else next(spare)) for b in range(256)]


class WordMerger:
    """Counts BPE symbols of many words at once; built from the text of a tokenizer file."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        suffix = spec["model"].get("end_of_word_suffix") or ""
        symbols = byte_symbols()
        self.inner = np.array([vocab[s] for s in symbols], np.int64)
        self.last = np.array([vocab[s + suffix] for s in symbols], np.int64)
        self.width = max(vocab.values()) + 1
        pairs = [(vocab[a] * self.width + vocab[b], rank, vocab[a + b]) for rank, (a, b) in enumerate(merges)]
        keys, ranks, made = (np.array(x, np.int64) for x in zip(*sorted(pairs)))
        self.keys, self.ranks, self.made = keys, ranks, made
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pattern = split["pattern"]["Regex"].replace(r"[^\s", r"[^\p{White_Space}")
        self.special = [t["content"] for t in spec["added_tokens"]]

    def counts(self, words: list[bytes]) -> np.ndarray:
        """Symbols left of each non-empty word."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        raw = np.frombuffer(b"".join(words), np.uint8)
        symbols = self.inner[raw]
        ends = np.cumsum(sizes) - 1
        symbols[ends] = self.last[raw[ends]]
        owner = np.repeat(np.arange(len(words)), sizes)
        left = sizes.copy()
        while len(symbols) > 1:
            keys = symbols[:-1] * self.width + symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            known = (self.keys[at] == keys) & (owner[:-1] == owner[1:])
            ranks = np.append(np.where(known, self.ranks[at], NO_RANK), NO_RANK)
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            lowest = np.repeat(np.minimum.reduceat(ranks, first), np.diff(np.append(first, len(ranks))))
            chosen = np.flatnonzero((ranks == lowest) & (ranks != NO_RANK))
            if not len(chosen):
                break
            # in a run such as "aaaa" the pairs overlap: every other one is applied
            fresh = np.append(True, np.diff(chosen) != 1)
            run_start = np.maximum.accumulate(np.where(fresh, chosen, 0))
            chosen = chosen[(chosen - run_start) % 2 == 0]
            symbols[chosen] = self.made[at[chosen]]
            np.subtract.at(left, owner[chosen], 1)
            stay = lowest != NO_RANK  # words without a ranked pair are done
            stay[chosen + 1] = False
            symbols, owner = symbols[stay], owner[stay]
        return left


class TextCounter:
    """Token counts of texts, with the words met so far kept in memory."""

    def __init__(self, merger: WordMerger):
        self.merger, self.known = merger, {}
        self.find = regex.compile(merger.pattern).findall
        self.special = regex.compile("|".join(map(regex.escape, merger.special))) if merger.special else None

    def words(self, text: str) -> tuple[list[str], int]:
        """The pre-tokens of a text, and how many special strings stand between them."""
        pieces = self.special.split(text) if self.special and "<|" in text else [text]
        words: list[str] = []
        for piece in pieces:
            # lower() would pick a final sigma by its neighbours; the vocabulary maps single characters
            words += self.find(unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower())
        return words, len(pieces) - 1

    def __call__(self, texts: list[str | None]) -> list[int]:
        if len(self.known) > MEMORY_WORDS:
            self.known.clear()
        out = []
        for at in range(0, len(texts), 200):
            cut = [self.words(t) if t else ([], 0) for t in texts[at:at + 200]]
            if new := list(set().union(*(w for w, _ in cut)) - self.known.keys()):
                self.known.update(zip(new, self.merger.counts([w.encode() for w in new]).tolist()))
            out += [sum(map(self.known.__getitem__, words)) + special for words, special in cut]
        return out


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens)`` for every row of ``docs(doc_id, text)``.

    ``tokenizer_file`` is read here and sent to the tasks. Counts equal the tokenizer's own for
    the whole text, without begin or end tokens; its special strings inside a text count as one
    token each. A null or empty text has none. Rows are independent, so repeated rows, null ids
    and other columns do not matter.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TextCounter(WordMerger(shared.value))
        for batch in batches:
            texts = batch.column("text")
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(counter(texts.to_pylist()), pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    return rows.mapInArrow(count, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None,
                          limit: int = 2048) -> DataFrame:
    """Tokens of every document, and whether they exceed a model's context of ``limit`` tokens.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counted = count_tokens(documents(spark, data_dir, "doc_id", "text"), path)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
