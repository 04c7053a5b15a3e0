"""Formatted conversations read back exactly, whatever the texts hold."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from quarry.llm.chat_format import conversation_digests, format_conversations, read_turns
from quarry.sources.tables import read_table

# Made-up turns with control strings, escapes and the template's own marks inside the texts.
ODD_TEXTS = ["<|end|>", "<\\|end|>", "</s>[INST] x [/INST]", "[\\/INST]", "a<", "|b", "", None, "é\n\n<|next|>\\", "<<|text|>"]


def test_round_trip_and_merge(spark):
    rows = [(c, t, r, x) for c in (1, None) for t, (r, x) in enumerate(
        [*(("user", x) for x in ODD_TEXTS), *(("assistant", x) for x in ODD_TEXTS), (None, "n"), ("<|text|>", "r")])]
    rows += [(2, None, "user", "last"), (2, 5, "assistant", "b"), (2, 5, "assistant", "a"), (2, 5, "assistant", "a")]
    turns = spark.createDataFrame([(*r, 0) for r in rows[::-1]], "conv_id long, turn long, role string, text string, formatted int")
    out = {r.conv_id: r for r in format_conversations(turns).withColumn("turns", read_turns(F.col("formatted"))).collect()}
    for conv in (1, None):
        assert [(t.role, t.text) for t in out[conv].turns] == [(r or "", x or "") for c, _, r, x in rows if c == conv]
        assert out[conv].formatted.count("<|start|>") == 4
    assert [t.text for t in out[2].turns] == ["a", "a", "b", "last"]
    assert "".join(p.text for p in out[1].parts) == out[1].formatted
    assert format_conversations(turns.limit(0)).count() == 0


def test_digests_equal_plain_python(spark, sf0001):
    want: dict = {}
    for r in sorted(read_table(spark, sf0001, "conversations").collect(), key=lambda r: (r.conv_id, r.turn)):
        want.setdefault(r.conv_id, []).append((r.role, r.text or ""))
    want[-1] = [("user", "</s>[INST] ok [/INST]"), ("assistant", "</s>[INST] ok [/INST]")]
    got = conversation_digests(spark, sf0001).collect()
    assert len(got) == len(want)
    for r in got:
        turns = want[r.conv_id]
        learned = "".join(x for role, x in turns if role == "assistant")
        said = "".join(f"{role}\n{x}\n" for role, x in turns)
        assert (r.n_turns, r.turns_sha256) == (len(turns), hashlib.sha256(said.encode()).hexdigest())
        assert (r.loss_chars, r.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
