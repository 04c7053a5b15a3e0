import hashlib
import re

import pytest

from quarry.llm.fill_in_middle import document_examples, read_parts, to_fill_in_middle

SCHEMA = "doc_id long, text string"
# made-up texts with odd line ends, marks, no lines and characters beyond 16 bits
TEXTS = ["one\ntwo\nthree\nfour", "no line feed", "\n\n\n", "ends with one\n", "a\r\nb\rc\n", "", None, "has a <S> mark\nb", "<P",
         "\U0001F600 smile\n\U0001F600\nend \\1 $2", "$1\\\n{2}\n", "x" * 300_000, "line of text\n" * 60_000 + "last"]


def expected(doc_id, text, percent=100):
    """The example built by cutting a list of lines."""
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return doc_id, len(lines), "plain", text
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (lines[:a], lines[a:b], lines[b:]))
    if h[3] % 100 < 50:
        return doc_id, len(lines), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(lines), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("percent", [100, 40])
def test_same_as_cutting_a_list_of_lines(spark, percent):
    rows = [(i + 50 * k, t) for k in range(4) for i, t in enumerate(TEXTS)] + [(None, "a\nb\n"), (2**60, "a\nb\n"), (2**60, "a\nb\n")]
    got = to_fill_in_middle(spark.createDataFrame(rows, SCHEMA), percent=percent).collect()
    assert sorted(map(tuple, got), key=repr) == sorted((expected(i, t, percent) for i, t in rows), key=repr)


def test_parts_put_together_are_the_text(spark):
    rows = [(i, t) for i, t in enumerate(TEXTS)]
    for r in read_parts(to_fill_in_middle(spark.createDataFrame(rows, SCHEMA))).collect():
        text = TEXTS[r.doc_id] or ""
        assert (r.output if r.form == "plain" else r.prefix + r.middle + r.suffix) == text


def test_other_units_and_columns(spark):
    docs = spark.createDataFrame([(1, "one two  three four", "x", 5)], "doc_id long, text string, form string, n int")
    row = read_parts(to_fill_in_middle(docs, unit=r"\s*+\S++|\s++")).first()
    assert row.n == 4 and row.prefix + row.middle + row.suffix == "one two  three four"
    assert all(re.fullmatch(r"(\s*\S+)*", part) for part in (row.prefix, row.middle, row.suffix))


def test_no_documents(spark):
    assert to_fill_in_middle(spark.createDataFrame([], SCHEMA)).collect() == []


def test_every_document_can_be_restored(spark, odd_dir):
    texts = spark.read.parquet(f"{odd_dir}/documents.parquet")
    digests = {r.doc_id: hashlib.sha256((r.text or "").encode()).hexdigest() for r in texts.collect()}
    rows = document_examples(spark, odd_dir).collect()
    assert len(rows) == texts.count()
    assert all(r.restored_sha256 == digests[r.doc_id] for r in rows)
    assert {r.form for r in rows} == {"plain", "psm", "spm"}
