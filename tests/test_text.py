"""Text rules: cleaning, tokenizing, normalizing, stop words, and the corpus."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from cilex.functions import text as X
from cilex.operators import corpus as C
from tests.builders import record, topic_df

STOP = ["the", "and", "with", "true", "file", "does"]


def corpus_of(spark, rows, colors=False):
    values = [record(url, msg) for url, msg in rows]
    return {r.artifact_url: r.features
            for r in C.prepare_corpus(topic_df(spark, values), STOP, colors=colors).collect()}


def test_edge_cases(spark):
    rows = [
        ("a", "2018-03-01 10:00:00  ERROR:\tConnection refused, retrying"),
        ("a", "2018-03-01 10:00:01   "),
        ("a", "File /usr/lib/app.py doesn't exist (timeout=30s). Connection lost."),
        ("b/xunit.xml", "ignored entirely"),
        ("c", "2018-03-01T10:00:00 build passed"),
        ("d", "\x1b[1;32mPASSED\x1b[0m"),
        ("e", "the and with true"),
        ("f", " "),
        ("", "orphan message"),
    ]
    got = corpus_of(spark, rows)
    assert got["a"][:4] == ["error", "connection", "refused", "retrying"]
    assert got["a"][-5:] == ["/usr/lib/app.py", "exist", "timeout=30s", "connection", "lost"]
    assert "b/xunit.xml" not in got
    assert got["c"] == ["2018-03-01t10:00:00", "build", "passed"]
    assert got["d"] == ["32mpassed\x1b"]
    assert got["e"] == []
    assert "f" not in got
    assert got[""] == ["orphan", "message"]


def test_color_codes_removed_on_request(spark):
    got = corpus_of(spark, [("d", "\x1b[1;32mPASSED\x1b[0m [15ms] done")], colors=True)
    assert got["d"] == ["passed", "15ms", "done"]


def test_blank_lines_are_unicode_aware(spark):
    # No-break, ideographic and vertical-tab spaces only: all blank.
    rows = [("a", " 　"), ("a", "\x0b\x0c"), ("a", "2026-03-01 00:00:00 "), ("a", "x")]
    df = topic_df(spark, [record(u, m) for u, m in rows])
    kept = C.topic_lines(df).select("offset", "cleaned_message").collect()
    assert [(r.offset, r.cleaned_message) for r in kept] == [(3, "x")]


def test_timestamps_and_whitespace(spark):
    df = spark.createDataFrame([("2026-03-01\t\t12:00:00 a  b\tc 2026-03-01T12:00:00.5 x",)], "m string")
    out = df.select(X.clean_message("m").alias("c")).first().c
    assert out == " a b c 2026-03-01T12:00:00.5 x"


def test_simple_lower_and_length(spark):
    df = spark.createDataFrame([(["ΟΔΟΣ", "İSTANBUL", "Ab", "étés", "ﬁle"],)], "t array<string>")
    assert df.select(X.normalize("t").alias("n")).first().n == ["οδοσ", "istanbul", "étés"]


def test_stop_words_keep_order_and_repeats(spark):
    df = spark.createDataFrame([(["fail", "with", "fail", "The", "with "],)], "t array<string>")
    assert df.select(X.without_words("t", ["with", "The", "with "]).alias("o")).first().o == ["fail", "fail"]


ALPHABET = list("ab .:,'-;!?()[]\"0189") + ["...", "--", "n't", "'s", "'LL", "x.", " ", "\t"]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.lists(st.sampled_from(ALPHABET), min_size=0, max_size=12), min_size=1, max_size=40),
       st.integers(min_value=0, max_value=10_000))
def test_line_tokens_concatenate_to_document_tokens(spark, pieces, seed):
    rng = random.Random(seed)
    lines = ["".join(p) for p in pieces]
    rng.shuffle(lines)
    df = spark.createDataFrame([(i, ln) for i, ln in enumerate(lines)], "i int, line string")
    per_line = [r.t for r in df.orderBy("i").select(X.tokenize("line").alias("t")).collect()]
    doc = spark.createDataFrame([(" ".join(lines),)], "d string").select(X.tokenize("d").alias("t")).first().t
    assert doc == [t for ts in per_line for t in ts]


def test_one_pass_features_equal_stepwise(spark):
    texts = ["Hello WORLD's end... it's ΟΔΟΣ, İstanbul: 12:30 x.y. done!", " the THE The with"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    one = df.select(X.features("t", STOP).alias("f")).collect()
    steps = df.select(X.without_words(X.normalize(X.tokenize("t")), STOP).alias("f")).collect()
    assert [r.f for r in one] == [r.f for r in steps]


def test_corpus_independent_of_partitioning(spark):
    rows = [(f"u{i % 5}", f"line {i} alpha{i % 7} beta gamma{i % 3}.") for i in range(200)]
    df = topic_df(spark, [record(u, m) for u, m in rows])
    a = sorted((r.artifact_url, tuple(r.features)) for r in C.prepare_corpus(df.repartition(1), STOP).collect())
    b = sorted((r.artifact_url, tuple(r.features)) for r in C.prepare_corpus(df.repartition(7), STOP).collect())
    assert a == b


def test_assembly_follows_partition_offset_order(spark):
    df = topic_df(spark, [record("u", "second")], partition=1, start=0).union(
        topic_df(spark, [record("u", "first")], partition=0, start=5))
    docs = C.assemble_documents(C.topic_lines(df)).first()
    assert docs.concat_msg == "first second" and docs.lines == 2


def test_punctuation_rule(spark):
    df = spark.createDataFrame([("a-b, c! «d» é",)], "m string")
    assert df.select(X.strip_punctuation("m").alias("o")).first().o == "ab c «d» é"
