"""Similarity digests of texts from their improbable byte windows.

Every window of 64 bytes has an entropy; how rarely an entropy occurs in the collection ranks the
windows. A window that stays the rarest of its surroundings over many shifts is a feature of the
text. Features are put into a chain of Bloom filters of 160 features each, and two digests are
compared by the bits that their filters share beyond chance.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import documents

WINDOW = 64
LEVELS = 1024  # entropy steps
MIN_LEAD = 16  # shifts over which a window must be the rarest
FILTER_BITS, FILTER_FEATURES, HASHES = 2048, 160, 5
BLOCK = 1 << 18
UNRANKED = np.iinfo(np.int32).max


def entropy_steps() -> np.ndarray:
    """What the c-th copy of a byte takes from a window's entropy, in 2**-20 bits."""
    c = np.arange(WINDOW + 1)
    total = c * np.log2(np.maximum(c, 1)) / WINDOW
    return np.append(0, np.round(np.diff(total) * 2**20)).astype(np.int32)


STEPS = entropy_steps()
FULL = int(STEPS.sum())


def window_levels(raw: np.ndarray) -> np.ndarray:
    """Entropy level, 0 to LEVELS - 1, of the window that starts at each byte but the last 63."""
    n = len(raw)
    ahead, behind = np.zeros(n, np.uint8), np.zeros(n, np.uint8)
    for start in range(0, n, BLOCK):  # blocks that stay in the cache
        part = raw[start:start + BLOCK + WINDOW - 1]
        m = min(BLOCK, n - start)
        for d in range(1, WINDOW):
            k = min(m, len(part) - d)
            if k <= 0:
                break
            same = (part[:k] == part[d:d + k]).view(np.uint8)
            ahead[start:start + k] += same
            behind[start + d:start + d + k] += same
    # moving by one byte takes the first byte's last copy out and lets the next byte's copy in
    change = STEPS[behind[WINDOW:] + 1] - STEPS[ahead[:n - WINDOW] + 1]
    first = STEPS[behind[:WINDOW] + 1].sum()
    taken = np.append(first, first + np.cumsum(change, dtype=np.int64))
    return ((FULL - taken) * (LEVELS - 1) // FULL).astype(np.int32)


def joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Texts end to end, each filled up with zeros to one window at least, and where each starts."""
    filled = [t if len(t) >= WINDOW else t.ljust(WINDOW, b"\0") for t in texts]
    starts = np.append(0, np.cumsum([len(t) for t in filled]))
    return np.frombuffer(b"".join(filled), np.uint8), starts


def own_levels(raw: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Levels of the windows inside one text; -1 for those that reach into the next."""
    levels = np.full(len(raw), -1, np.int32)
    levels[:len(raw) - WINDOW + 1] = window_levels(raw)
    for end in starts[1:]:
        levels[end - WINDOW + 1:end] = -1
    return levels


def features(texts: list[bytes], ranks: np.ndarray) -> list[np.ndarray]:
    """64-bit hashes of each text's features, in order of their place."""
    raw, starts = joined(texts)
    levels = own_levels(raw, starts)
    rank = np.where(levels < 0, UNRANKED, ranks[levels]).astype(np.int64)
    # the rarest window, first among equals, of every 64 neighbouring ones: minima over doubled spans
    low = np.concatenate([np.full(WINDOW - 1, UNRANKED), rank]) << 32 | np.arange(len(rank) + WINDOW - 1)
    span = 1
    while span < WINDOW:
        low = np.minimum(low, np.append(low[span:], np.full(span, UNRANKED << 32 | UNRANKED)))
        span *= 2
    low = low[:len(rank)]
    edges = np.flatnonzero(np.append(True, low[1:] != low[:-1]))
    lead = np.diff(np.append(edges, len(low)))
    won = low[edges][(lead >= MIN_LEAD) & (low[edges] >> 32 != UNRANKED)]
    places = (won & 0xFFFFFFFF) - (WINDOW - 1)
    words = np.lib.stride_tricks.sliding_window_view(raw, WINDOW)[places].view(np.uint64) if len(places) else np.empty((0, 8), np.uint64)
    hashes = np.zeros(len(places), np.uint64)
    for k in range(words.shape[1]):
        hashes = (hashes ^ words[:, k]) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    return np.split(hashes, np.searchsorted(places, starts[1:-1]))


def filters(hashes: np.ndarray) -> np.ndarray:
    """The chain of Bloom filters with a text's distinct features, as rows of bits."""
    _, first = np.unique(hashes, return_index=True)
    distinct = hashes[np.sort(first)]
    out = np.zeros((max(1, -(-len(distinct) // FILTER_FEATURES)), FILTER_BITS), np.uint8)
    row = np.arange(len(distinct)) // FILTER_FEATURES
    for k in range(HASHES):
        out[row, (distinct >> np.uint64(11 * k)).astype(np.int64) % FILTER_BITS] = 1
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Mean over the shorter chain's filters of the best overlap, from 0 (chance) to 1 (contained)."""
    if a is b or a.shape == b.shape and (a == b).all():
        return 1.0
    if len(a) > len(b):
        a, b = b, a
    wide = b.astype(np.float32)
    held = wide.sum(1)
    best = []
    for at in range(0, len(a), 64):
        some = a[at:at + 64].astype(np.float32)
        own = some.sum(1)[:, None]
        chance = own * held / FILTER_BITS
        most = np.minimum(own, held)
        best.append(((some @ wide.T - chance) / np.maximum(most - chance, 1e-9)).max(1))
    return float(np.clip(np.concatenate(best), 0, 1).mean())


def printed(chain: np.ndarray) -> str:
    return base64.b64encode(np.packbits(chain, axis=1).tobytes()).decode()


def level_ranks(docs: DataFrame) -> np.ndarray:
    """Rank of every entropy level by how often it occurs in all texts of ``docs``, rarest first.

    Windows of hardly any variety, such as runs of one character, count as common.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(LEVELS, np.int64)
        for batch in batches:
            for texts in blocks([(t or "").encode() for t in batch.column("text").to_pylist()]):
                levels = own_levels(*joined(texts))
                total += np.bincount(levels[levels >= 0], minlength=LEVELS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(LEVELS)), pa.array(total)], names=["level", "n"])

    counted = docs.select("text").mapInArrow(count, "level long, n long").groupBy("level").agg(F.sum("n").alias("n")).collect()
    total = np.zeros(LEVELS, np.int64)
    for row in counted:
        total[row.level] = row.n
    total[:LEVELS // 8] += total.max() + 1
    ranks = np.empty(LEVELS, np.int32)
    ranks[np.lexsort((np.arange(LEVELS), total))] = np.arange(LEVELS)
    return ranks


def blocks(texts: list[bytes]) -> Iterator[list[bytes]]:
    """Runs of texts of about BLOCK bytes, so that small texts share numpy calls."""
    run: list[bytes] = []
    size = 0
    for text in texts:
        run.append(text)
        size += len(text)
        if size >= BLOCK:
            yield run
            run, size = [], 0
    if run:
        yield run


def edited(text: str, following: str) -> str:
    """The text whose last half is replaced by the start of the following one."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def compare_with_next(docs: DataFrame, ranks: np.ndarray, partitions: int | None = None) -> DataFrame:
    """Digest every row of ``docs(doc_id, text)`` and an edited text, and compare digests.

    Rows follow each other by descending ``doc_id`` (nulls last, equal ids by text), the first
    comes after the last. A null text is empty. Texts cross the network once: they are dealt out
    by ranges of ids, and the first row of each range also goes to the range before it.
    """
    n = partitions or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = 4 * n  # several per partition even out their sizes
    cuts = docs.agg(F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges + 1)], 100 * ranges), F.max("doc_id")).first()
    firsts = np.unique(np.array([*(cuts[0] or []), *([] if cuts[1] is None else [cuts[1]])], np.int64))

    @F.pandas_udf("array<struct<part:int,tail:boolean>>")
    def places(ids, known):  # ids without nulls, or pandas would round them to doubles
        import pandas as pd

        ids, known = ids.to_numpy(np.int64), known.to_numpy(bool)
        at = np.where(known, len(firsts) - 1 - np.searchsorted(firsts, ids), max(len(firsts) - 1, 0))
        opens = np.isin(ids, firsts) & known if len(firsts) else np.ones(len(ids), bool)
        last = max(len(firsts) - 1, 0)
        return pd.Series([[{"part": p, "tail": False}] + ([{"part": p - 1 if p else last, "tail": True}] if o else [])
                          for p, o in zip(at.tolist(), opens.tolist())])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the row whose successor is still to come: part, id, text, filters
        for batch in batches:
            rows = list(zip(*(batch.column(c).to_pylist() for c in ("part", "tail", "doc_id", "text"))))
            for start in range(0, len(rows), 128):
                run = rows[start:start + 128]
                chains = digest([r[3] for r in run])
                pairs = []
                for (part, tail, key, text), chain in zip(run, chains):
                    if held and held[0] == part:
                        pairs.append((held, (text, chain)))
                    held = None if tail else (part, key, text, chain)
                changed = [edited(a[2], b[0]) for a, b in pairs]
                again = digest(changed)
                yield pa.RecordBatch.from_arrays([
                    pa.array([a[1] for a, _ in pairs], pa.int64()),
                    pa.array([len(a[2]) for a, _ in pairs], pa.int64()),
                    pa.array([hashlib.sha256(t.encode()).hexdigest() for t in changed], pa.string()),
                    pa.array([printed(a[3]) for a, _ in pairs], pa.string()),
                    pa.array([printed(c) for c in again], pa.string()),
                    pa.array([likeness(a[3], c) for (a, _), c in zip(pairs, again)], pa.float64()),
                    pa.array([likeness(a[3], b[1]) for a, b in pairs], pa.float64()),
                ], names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    def digest(texts: list[str]) -> list[np.ndarray]:
        return [filters(h) for run in blocks([t.encode() for t in texts]) for h in features(run, ranks)]

    dealt = (docs.select(F.explode(places(F.coalesce(F.col("doc_id").cast("long"), F.lit(0)), F.col("doc_id").isNotNull())).alias("p"), F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
             .select("p.part", "p.tail", "doc_id", "text")
             .repartition(n, "part").sortWithinPartitions("part", "tail", F.desc_nulls_last("doc_id"), "text"))
    return dealt.mapInArrow(compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                     "edited_fingerprint string, near_edited double, near_next double")


def document_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digest every document and its edited text; likeness to the edited and to the next document."""
    docs = documents(spark, data_dir, "doc_id", "text")
    return compare_with_next(docs, level_ranks(docs))
