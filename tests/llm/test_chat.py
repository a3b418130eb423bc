"""Chat examples read back against the turns they came from.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from rookery.llm.chat import escape, example_digests, format_examples, unescape

TRICKY = ["</s>[INST] ok [/INST]", "<\\s>", "\\", "\\\\</s>\\", "<s>[INST] user [/INST] x</s>", "<</s>s>", "", "a\nb 🙂", "$1"]


def test_escaping_is_reversible_and_hides_control_strings(spark):
    df = spark.createDataFrame([(t,) for t in TRICKY], "t string")
    for r in df.select("t", escape(F.col("t")).alias("e"), unescape(escape(F.col("t"))).alias("u")).collect():
        assert r.u == r.t and not any(m in r.e for m in ["<s>", "</s>", "[INST]", "[/INST]"])


def test_each_reply_is_trained_once_and_all_turns_come_back(spark):
    talks = {
        1: [("system", "be brief"), ("user", "hi"), ("assistant", "hello"), ("user", "bye"), ("assistant", "ok")],
        2: [("user", t) if i % 2 else ("assistant", t) for i, t in enumerate(TRICKY)],
        3: [("user", "no reply")],
        4: [("", ""), ("assistant", ""), ("user", "after")],
    }
    rows = [(c, i, r or None, t or None, "extra") for c, turns in talks.items() for i, (r, t) in enumerate(turns)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, example string")
    examples = format_examples(df)
    assert examples.where("conv_id = 1").count() == 2 and examples.where("conv_id = 4").count() == 2
    got = {r.conv_id: r for r in example_digests(examples).collect()}
    for c, turns in talks.items():
        said = "".join(f"{r}\n{t}\n" for r, t in turns)
        loss = "".join(t for r, t in turns if r == "assistant")
        assert got[c].n_turns == len(turns) and got[c].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert got[c].loss_chars == len(loss) and got[c].loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    sizes = {r.conv_id: r.n for r in examples.groupBy("conv_id").agg(F.sum(F.char_length("text")).alias("n")).collect()}
    assert {c: r.formatted_chars for c, r in got.items()} == sizes


def test_null_turns_repeats_and_no_rows(spark):
    schema = "conv_id long, turn long, role string, text string"
    df = spark.createDataFrame([(1, 0, "user", "a"), (1, None, "assistant", "b"), (1, 0, "user", "a")], schema)
    assert [r.text.count("</s>") for r in format_examples(df).orderBy("example").collect()] == [1, 3]
    assert example_digests(format_examples(df.limit(0))).count() == 0
