"""Secret scanning that links the parts of a credential, in DataFrame operations only.

Assigned secrets, access identifiers and long hex strings are reported wherever they stand. A
forty-character key or an endpoint address alone says little; it is reported only if an access
identifier stands close to it, which an interval join over the places of all parts finds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from quarry.llm.common import documents, materialised

# Kind, pattern, group whose length counts, least length. A match that is too short is used up.
STRONG = [
    ("assign", r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]{12,}+", 0, 16),
    ("hex", r"[0-9a-f]{32,}+", 0, 32),
]
WEAK = [
    ("key", r"(?<![A-Za-z0-9+/=])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])", 0, 40),
    ("endpoint", r"""(?:https?|s3|wss?|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\s"'<>]+""", 0, 10),
]
KINDS = [kind for kind, *_ in STRONG + WEAK]
#: An identifier belongs to a weak part that starts within so many characters of it.
SCOPE = 400


def matches(text: Column, pattern: str, group: int, least: int) -> Column:
    """All matches as ``(gap, length, fits)``; ``gap`` counts the characters since the last match."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    judged = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    # zipped, each array is made once; inside the function it would be made again for every match
    each = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("match"), judged.alias("judged"))
    return F.when(text.rlike(pattern), F.transform(F.filter(each, lambda m: m["match"].isNotNull()), lambda m: F.struct(
        F.length(m["gap"]).alias("gap"), F.length(m["match"]).alias("length"), (F.length(m["judged"]) >= least).alias("fits"))))


def find_secrets(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """``docs(doc_id, text)`` to ``(doc_id, spans)``, one row per row.

    ``spans`` is an array of ``(start, kind, end)`` by start, then kind; ``kind`` is an index into
    KINDS, and places count characters from 0, the end exclusive. A null or empty text has no
    spans. Rows are told apart by their place, so ids may be null or repeat.
    """
    patterns = STRONG + WEAK
    scanned = materialised(docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id",
        F.array(*(matches(F.col("text"), *p[1:]) for p in patterns)).alias("found")), "secret_matches")
    each = scanned.select("row", F.posexplode("found").alias("kind", "m")).select("row", "kind", F.posexplode("m").alias("n", "m"))
    # where a match ends: all gaps and matches of its kind up to it
    end = F.sum(F.col("m.gap") + F.col("m.length")).over(W.partitionBy("row", "kind").orderBy("n"))
    spans = each.select("row", "kind", "m", end.cast("int").alias("end")).where("m.fits").select(
        "row", "kind", (F.col("end") - F.col("m.length")).alias("start"), "end")
    spans = materialised(spans, "secret_spans")

    cell = F.floor(F.col("start") / scope)
    known = spans.where(F.col("kind") == KINDS.index("access")).groupBy("row", cell.alias("cell")).agg(
        F.min("start").alias("first"), F.max("start").alias("last"))
    known = known.select("row", "first", "last", F.explode(F.sequence(F.col("cell") - 1, F.col("cell") + 1)).alias("cell"))
    weak = spans.where(F.col("kind") >= len(STRONG)).withColumn("cell", cell).alias("w")
    linked = weak.join(known.alias("k"), (F.col("w.row") == F.col("k.row")) & (F.col("w.cell") == F.col("k.cell"))
                       & (F.col("k.first") <= F.col("w.start") + scope) & (F.col("k.last") >= F.col("w.start") - scope), "left_semi")
    reported = spans.where(F.col("kind") < len(STRONG)).unionByName(linked.drop("cell"))
    gathered = reported.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end"))).alias("spans"))
    return scanned.select("row", "doc_id").join(gathered, "row", "left").select(
        "doc_id", F.coalesce("spans", F.expr("cast(array() as array<struct<start:int,kind:int,end:int>>)")).alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, and the places of all parts."""
    found = find_secrets(documents(spark, data_dir, "doc_id", "text"))

    def count(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    base = F.filter("spans", lambda s: s["kind"] < len(STRONG))
    return found.select("doc_id", *map(count, range(len(STRONG))), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
