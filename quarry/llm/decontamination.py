"""Benchmark decontamination with a generalised suffix automaton.

The test items' words form one automaton that recognises every run of words of every item.
Documents stream through it word by word; where the longest match reaches a window, the words are
a leak, and the state of the automaton tells the items. Items of fewer words than a window match as
a whole.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import documents, small_batches
from quarry.sources.tables import read_table

# Words are runs of ASCII letters and digits and of all characters beyond ASCII, in lower case.
SPACED = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Words of test items that one automaton holds; more items take more passes over the documents.
SHARD_WORDS = 200_000


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(SPACED).split()


class ItemAutomaton:
    """All runs of words of some test items, and the items whose windows end in a state."""

    def __init__(self, items: list[tuple[object, str | None]], window: int):
        self.window = window
        self.word_ids: dict[bytes, int] = {}
        self.items_at: dict[tuple[int, int], set] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = array("l", [-1]), array("l", [0])
        texts = [(item, [self.word_ids.setdefault(w, len(self.word_ids) + 1) for w in words_of(text)]) for item, text in items]
        for _, ids in texts:
            last = 0
            for word in ids:
                last = self._extend(last, word)
        for item, ids in texts:
            state, size = 0, min(window, len(ids))
            for i, word in enumerate(ids):
                state = self._suffix(self.next[state][word], size)
                if i + 1 >= size:
                    self.items_at.setdefault((state, size), set()).add(item)
        #: Words of a window, longest first; only items of fewer words have shorter ones.
        self.lengths = sorted({size for _, size in self.items_at}, reverse=True)

    def _state(self, length: int, link: int, moves: dict[int, int]) -> int:
        self.next.append(moves)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, at: int, word: int, target: int) -> int:
        """A copy of ``target`` for the shorter runs that reach it from ``at``."""
        copy = self._state(self.length[at] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while at >= 0 and self.next[at].get(word) == target:
            self.next[at][word] = copy
            at = self.link[at]
        return copy

    def _extend(self, last: int, word: int) -> int:
        """Append a word to the item that ended in state ``last``."""
        if (target := self.next[last].get(word)) is not None:  # an earlier item has this run
            return target if self.length[target] == self.length[last] + 1 else self._split(last, word, target)
        new = self._state(self.length[last] + 1, 0, {})
        at = last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at >= 0:
            target = self.next[at][word]
            self.link[new] = target if self.length[target] == self.length[at] + 1 else self._split(at, word, target)
        return new

    def _suffix(self, state: int, size: int) -> int:
        """The state of the last ``size`` words of a run that ends in ``state``."""
        while state and self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def leaks(self, words: list[bytes]) -> tuple[np.ndarray, set]:
        """Which words lie in a window of some item, and those items."""
        hit, found = np.zeros(len(words), bool), set()
        if not self.lengths or len(words) < self.lengths[-1]:
            return hit, found
        ids = np.fromiter(map(self.word_ids.get, words, repeat(0)), np.int64, len(words))
        # only runs of known words that are long enough for the shortest window can match
        edges = np.flatnonzero(np.diff(np.concatenate([[0], ids > 0, [0]]).astype(np.int8)))
        for start, end in edges.reshape(-1, 2)[np.diff(edges.reshape(-1, 2))[:, 0] >= self.lengths[-1]].tolist():
            state = matched = 0
            run = ids[start:end].tolist()
            for i, word in enumerate(run):
                while state and word not in self.next[state]:
                    state = self.link[state]
                    matched = self.length[state]
                state = self.next[state].get(word, 0)
                matched = matched + 1 if state else 0
                if matched > self.window:  # no longer match is needed
                    state, matched = self._suffix(state, self.window), self.window
                at = state
                for size in self.lengths if matched >= self.lengths[-1] else ():
                    if size <= matched:
                        at = self._suffix(at, size)
                        if items := self.items_at.get((at, size)):
                            found |= items
                            hit[start + i + 1 - size:start + i + 1] = True
        return hit, found


def automata(items: DataFrame, window: int, shard_words: int = SHARD_WORDS) -> Iterator[ItemAutomaton]:
    """Automata over all rows of ``items(item_id, text)``, each over about ``shard_words`` words.

    The items pass through the driver one by one; an automaton holds a bounded number of them.
    """
    shard, size = [], 0
    for row in items.select("item_id", "text").toLocalIterator():
        shard.append((row.item_id, row.text))
        size += len(words_of(row.text))
        if size >= shard_words:
            yield ItemAutomaton(shard, window)
            shard, size = [], 0
    if shard:
        yield ItemAutomaton(shard, window)


def find_leaks(docs: DataFrame, items: DataFrame, window: int = 10, shard_words: int = SHARD_WORDS) -> DataFrame:
    """``docs(doc_id, text)`` to ``(doc_id, n_words, hits, items)``, one row per row.

    ``hits`` are the leaked words as ``(start, end)`` runs of word numbers, ``items`` the ids (as
    text) of the items with a window in the document. Null and empty texts have no words; items
    without words match nothing; a null item id is left out of ``items``.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, text string, n_words long, hits array<struct<start:int,end:int>>, items array<string>"
    out = docs.select("doc_id", "text", F.lit(0).cast("long").alias("n_words"), F.expr("cast(array() as array<struct<start:int,end:int>>)").alias("hits"),
                      F.expr("cast(array() as array<string>)").alias("items"))
    for automaton in automata(items, window, shard_words):
        shared = docs.sparkSession.sparkContext.broadcast(automaton)

        def scan(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches):
                counts, hits, items = [], [], []
                for text, old, names in zip(*(batch.column(c).to_pylist() for c in ("text", "hits", "items"))):
                    words = words_of(text)
                    hit, found = shared.value.leaks(words)
                    for run in old:
                        hit[run["start"]:run["end"]] = True
                    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit, [0]]).astype(np.int8))) if hit.any() else np.empty(0, int)
                    counts.append(len(words))
                    hits.append([{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()])
                    items.append(sorted({*names, *(str(i) for i in found if i is not None)}))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), batch.column("text"), pa.array(counts, pa.int64()),
                     pa.array(hits, batch.schema.field("hits").type), pa.array(items, batch.schema.field("items").type)],
                    names=["doc_id", "text", "n_words", "hits", "items"])

        out = out.mapInArrow(scan, schema)
    return out.select("doc_id", "n_words", "hits", "items")


def without_leaks(text: str, hit: np.ndarray) -> str:
    """The text without its leaked words; what stands between two of them goes too."""
    raw, kept, at = text.encode(), [], 0
    spans = [m.span() for m in WORD.finditer(raw)]
    for start, end in np.flatnonzero(np.diff(np.concatenate([[0], hit, [0]]).astype(np.int8))).reshape(-1, 2).tolist():
        kept.append(raw[at:spans[start][0]])
        at = spans[end - 1][1]
    return b"".join([*kept, raw[at:]]).decode()


def remove_leaks(docs: DataFrame, items: DataFrame, window: int = 10, max_share: float = 0.5,
                 shard_words: int = SHARD_WORDS) -> DataFrame:
    """``docs`` with all leaked words cut out of ``text``.

    A document of which more than ``max_share`` of the words are leaked is dropped. Documents
    without a leak stay as they are, all other columns too. The leaks of all items are marked
    before anything is cut, so the result does not depend on how items are dealt to automata.
    """
    # ``hits`` has a byte for each word of the text, or is null as long as no word is leaked
    marked = docs.select(F.struct("*").alias("doc"), F.lit(None).cast("binary").alias("hits"))
    for automaton in automata(items, window, shard_words):
        shared = docs.sparkSession.sparkContext.broadcast(automaton)

        def mark(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches):
                hits = []
                for text, old in zip(batch.column("doc").field("text").to_pylist(), batch.column("hits").to_pylist()):
                    hit, _ = shared.value.leaks(words_of(text))
                    if old is not None:
                        hit |= np.frombuffer(old, bool)
                    hits.append(hit.tobytes() if hit.any() else None)
                yield batch.set_column(1, batch.schema.field(1), pa.array(hits, batch.schema.field(1).type))

        marked = marked.mapInArrow(mark, marked.schema)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            doc = pa.RecordBatch.from_struct_array(batch.column("doc"))
            texts, keep = doc.column("text").to_pylist(), []
            for i, marks in enumerate(batch.column("hits").to_pylist()):
                hit = np.frombuffer(marks or b"", bool)
                keep.append(marks is None or hit.mean() <= max_share)
                if keep[-1] and marks is not None:
                    texts[i] = without_leaks(texts[i], hit)
            at = doc.schema.get_field_index("text")
            yield doc.set_column(at, doc.schema.field(at), pa.array(texts, doc.schema.field(at).type)).filter(pa.array(keep, pa.bool_()))

    return marked.mapInArrow(cut, docs.schema)


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its words that repeat windows of the benchmark, and the items they are from."""
    found = find_leaks(documents(spark, data_dir, "doc_id", "text"), read_table(spark, data_dir, "benchmark"))
    hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, run: n + run["end"] - run["start"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))
