"""Token counts equal the tokenizer library's own."""

from __future__ import annotations

import os
import random

from tokenizers import Tokenizer

from quarry.llm.token_counts import TextCounter, WordMerger, count_tokens, document_token_counts
from quarry.sources.tables import read_table

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = ["", None, "aaaaaaa aaaa", "I'LL don't we've 1234 ½ ² x_y!!??", "a<|endoftext|>b<|startoftext|>", "ΟΔΥΣΣΕΥΣ ΣΑΣ", "İstanbul é ẞ",
       "中文字符 日本語　テスト", "\x1c\x1f\x85​﻿\x00", "🙂👩‍👩‍👧 ok", "w" * 5000]


def library_counts(texts):
    tokenizer = Tokenizer.from_file(FILE)
    return [len(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in texts]


def test_odd_and_random_texts():
    rng = random.Random(5)
    alphabet = "aeinst' .,19\n-é漢ß Σ"
    texts = ODD + ["".join(rng.choices(alphabet, k=rng.randint(1, 60))) for _ in range(3000)]
    assert TextCounter(WordMerger(open(FILE, encoding="utf-8").read()))(texts) == library_counts(texts)


def test_rows(spark, sf0001):
    rows = [(i if i != 3 else None, t, "x") for i, t in enumerate(ODD + ODD)]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    got = count_tokens(df, FILE).collect()
    assert sorted(r.n_tokens for r in got) == sorted(library_counts(ODD + ODD))
    assert count_tokens(df.limit(0), FILE).count() == 0
    texts = {r.doc_id: r.text for r in read_table(spark, sf0001, "documents").collect()}
    counted = document_token_counts(spark, sf0001).collect()
    assert [r.n_tokens for r in counted] == library_counts([texts[r.doc_id] for r in counted])
    assert all(r.n_bytes == len((texts[r.doc_id] or "").encode()) and r.over_limit == (r.n_tokens > 2048) for r in counted)
