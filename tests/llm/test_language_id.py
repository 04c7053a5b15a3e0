"""Held-out accuracy of the language predictions, and texts without any language."""

from __future__ import annotations

import random
import zlib

from corpus_pipeline import recognised_language
from quarry.llm.language_id import document_languages, drop_unrecognised, fit, predict_languages
from quarry.sources.tables import read_table


def test_held_out_accuracy(spark, sf001):
    lang = {r.doc_id: r.lang for r in read_table(spark, sf001, "documents").select("doc_id", "lang").collect()}
    got = document_languages(spark, sf001).collect()
    assert sorted(r.doc_id for r in got) == sorted(lang)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1 for r in got)
    judged = [r.lang_pred == lang[r.doc_id] for r in got if r.held_out]
    assert sum(judged) / len(judged) > 0.95


def test_odd_rows(spark):
    rows = [(i, t, lang, 1) for i, (t, lang) in enumerate([("the cat and the dog", "en"), ("der Hund und die Katze", "de")] * 5)]
    rows += [(None, "the", None, 1), (20, None, "en", 1), (21, "", "en", 1), (22, "12 34 !?", "de", 1), (23, "the \0 dog " * 200_000, None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")
    model = fit(docs)
    got = {r.doc_id: r.lang_pred for r in predict_languages(docs, model).collect()}
    assert [got[i] for i in (0, 1, 20, 21, 22, 23)] == ["en", "de", "und", "und", "und", "en"]
    kept = drop_unrecognised(docs, model, 0.1)
    assert kept.schema == docs.schema and kept.count() == 12
    assert {r.lang_pred for r in predict_languages(docs, fit(docs.limit(0))).collect()} == {"und"}


def test_text_in_no_known_language_is_dropped(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    rng = random.Random(5)
    # made-up junk: random letters, and scripts that none of the documents has
    junk = [" ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(3, 9))) for _ in range(n)) for n in (20, 50, 400)]
    junk += ["Это предложение написано кириллицей.", "漢字仮名交文です", "Ж"]
    rows = spark.createDataFrame([(-1 - i, t) for i, t in enumerate(junk)], "doc_id long, text string")
    kept = recognised_language(spark, docs.unionByName(rows, allowMissingColumns=True), sf001)
    lost = {r.doc_id for r in docs.select("doc_id").subtract(kept.select("doc_id")).collect()}
    assert kept.where("doc_id < 0").count() == 0
    assert all(not any(map(str.isalpha, r.text or "")) for r in docs.where(docs.doc_id.isin(list(lost))).collect())


def test_kept_documents_are_labelled_by_their_text(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    texts = {r.lang: r.text for r in docs.where("length(text) > 2000 and lang in ('en', 'de')").orderBy("doc_id").limit(200).collect()}
    assert set(texts) == {"en", "de"}
    # made-up labels: one is wrong, one is missing
    rows = spark.createDataFrame([(-1, texts["en"], "de"), (-2, texts["de"], None)], "doc_id long, text string, lang string")
    kept = recognised_language(spark, docs.unionByName(rows, allowMissingColumns=True), sf001)
    assert {r.doc_id: r.lang for r in kept.where("doc_id < 0").collect()} == {-1: "en", -2: "de"}
