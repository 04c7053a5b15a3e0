"""Secret spans against plain regular expressions. All credentials here are made up."""

from __future__ import annotations

import hashlib
import random
import re

from quarry.llm.secret_scan import KINDS, SCOPE, document_secrets, find_secrets
from quarry.sources.tables import read_table

ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def plain_spans(text):
    text = text or ""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    spans += [(m.start(), 1, m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    spans += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 32]
    known = [s for s, kind, _ in spans if kind == 1]
    weak = [(m.start(), 3, m.end()) for m in re.finditer(r"(?<![A-Za-z0-9+/=])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])", text)]
    weak += [(m.start(), 4, m.end()) for m in re.finditer(r"""(?:https?|s3)://[^\s"'<>]+""", text)]
    return sorted(spans + [w for w in weak if any(abs(w[0] - s) <= SCOPE for s in known)])


def test_documents(spark, sf001):
    texts = {r.doc_id: r.text for r in read_table(spark, sf001, "documents").collect()}
    got = document_secrets(spark, sf001).collect()
    assert len(got) == len(texts) and sum(r.n_assign + r.n_access + r.n_hex for r in got) > 0
    for r in got:
        spans = plain_spans(texts[r.doc_id])
        text = lambda some: ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in some)
        assert r.spans == text(spans)
        assert r.base_sha256 == hashlib.sha256(text([s for s in spans if s[1] < 3]).encode()).hexdigest()
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(s[1] == k for s in spans) for k in range(3)]


def test_odd_texts(spark):
    rng = random.Random(8)
    parts = ["token=", "SECRET : \"", "api_key='", "AKIA" + "B7" * 8, "AKIAX", "0af3" * 9, "Ab1+" * 10, "https://x.org/a", " ", "\n", "é", "=", "pass", "x" * 300]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(400)]
    texts += [None, "", "token=secret=abcdefghij", "password: \"secret: abcdefgh", "tokentoken=12345678", texts[0], "0af3" * 9 + " " + "ü" * 500_000 + "0af3" * 9]
    df = spark.createDataFrame([(i % 300 or None, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, row int")
    got = sorted((str(r.doc_id), [tuple(s) for s in r.spans]) for r in find_secrets(df).collect())
    assert got == sorted((str(i % 300 or None), plain_spans(t)) for i, t in enumerate(texts))
    assert find_secrets(df.limit(0)).count() == 0
