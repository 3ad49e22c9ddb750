"""Keywords, gapless ids and the numbered report."""

from __future__ import annotations

from pyspark.sql import functions as F

from cilex.operators import corpus as C
from cilex.operators import ids as I
from cilex.operators import report as RP
from cilex.operators import vocab as V
from tests.builders import record, topic_df, vectors_df
from tests.test_plans import plan_of

STOP = ["the"]


def test_number_rows_is_gapless_and_ordered(spark):
    keys = [(f"a{i % 13:02d}", f"k{(i * 7919) % 1000:04d}") for i in range(2000)]
    keys += [("hot", f"k{i:04d}") for i in range(3000)]
    df = spark.createDataFrame(keys, "artifact_url string, keyword string").distinct()
    out = I.number_rows(df, ["artifact_url", "keyword"], partitions=11).collect()
    got = sorted((r.id, r.artifact_url, r.keyword) for r in out)
    assert [g[0] for g in got] == list(range(1, len(got) + 1))
    assert [(g[1], g[2]) for g in got] == sorted((g[1], g[2]) for g in got)


def test_prefix_sums_and_report_numbering(spark):
    rows = [(f"a{i:03d}", (i * 37) % 11) for i in range(300)]
    df = spark.createDataFrame(rows, "artifact_url string, n int")
    got = {r.artifact_url: r.before for r in I.prefix_sums(df, ["artifact_url"], "n", partitions=7).collect()}
    running, want = 0, {}
    for url, n in sorted(rows):
        want[url] = running
        running += n
    assert got == want
    pairs = [("hot", f"k{i:04d}") for i in range(2500)] + [(f"a{i % 40:02d}", f"w{i:03d}") for i in range(600)]
    known = spark.createDataFrame(pairs, "artifact_url string, keyword string").distinct()
    out = sorted((r.id, r.artifact_url, r.keyword) for r in RP.number_reports(known).collect())
    assert [o[0] for o in out] == list(range(1, len(out) + 1))
    assert [(o[1], o[2]) for o in out] == sorted((o[1], o[2]) for o in out)


def test_keywords_known_unknown_partition(spark):
    rows = [("u1", "fail fail fail build"), ("u2", "fail build"), ("u3", "deploy deploy timeout")]
    lines = C.corpus_lines(topic_df(spark, [record(u, m) for u, m in rows]), STOP)
    kw = V.artifact_keywords(lines)
    assert {(r.artifact_url, r.keyword, r["count"]) for r in kw.collect()} == {
        ("u1", "fail", 3), ("u1", "build", 1), ("u3", "deploy", 2), ("u3", "timeout", 1)}
    vec = vectors_df(spark, [("fail", (1, 0)), ("build", (1, 1)), ("deploy", (0, 1))])
    known = {tuple(r) for r in RP.known_keywords(kw, vec).collect()}
    unknown = {tuple(r) for r in RP.unknown_keywords(kw, vec).collect()}
    assert unknown == {("u3", "timeout")}
    assert known | unknown == {(r.artifact_url, r.keyword) for r in kw.collect()}
    assert not known & unknown


def test_words_of_long_lines_do_not_wait_for_the_total_of_their_artifact(spark):
    # Made-up lines: one long, short ones that add up or not, without an artifact, without words, with a missing word.
    rows = [("long", ["fail", "build", "fail"]), ("long", ["once"]), ("adds", ["fail", "fail"]), ("adds", ["disk"]),
            ("short", ["fail", "disk"]), (None, ["fail", "disk", "full"]), ("none", None), ("none", []),
            ("gap", ["fail", None, None, "disk"])]
    found = V.artifact_keywords(spark.createDataFrame(rows, "artifact_url string, features array<string>"))
    assert {tuple(r) for r in found.collect()} == {
        ("long", "fail", 2), ("long", "build", 1), ("long", "once", 1), ("adds", "fail", 2), ("adds", "disk", 1)}
    long_lines = plan_of(found).split("Union")[1].split("Join")[0]
    assert "Scan" in long_lines and "Exchange" not in long_lines


def test_marked_keywords_divide_as_a_look_into_the_model_does(spark):
    rows = [("u1", "fail"), ("u1", "fail"), ("u2", "fail"), (None, "fail"), ("u1", None), ("u1", "other"), ("", "")]
    keywords = spark.createDataFrame(rows, "artifact_url string, keyword string")
    vec = vectors_df(spark, [("fail", (1, 0)), ("fail", (1, 1)), ("disk", (0, 1))])
    marked = RP.mark_known(keywords, vec)
    for divide in (RP.known_keywords, RP.unknown_keywords):
        assert sorted(divide(marked, vec).collect(), key=repr) == sorted(divide(keywords, vec).collect(), key=repr)


def test_report_looks_its_keywords_up_once(spark):
    lines = C.corpus_lines(topic_df(spark, [record("u1", "alpha bravo zulu")]), STOP)
    run = RP.generate_report(lines, vectors_df(spark, [("alpha", (1, 0)), ("bravo", (1, 1))]), k=1)
    assert "Join" not in plan_of(run.unknown) and "Exchange" not in plan_of(run.unknown)
    assert [tuple(r) for r in run.unknown.collect()] == [("u1", "zulu")]


def test_report_repeats_a_word_across_artifacts(spark):
    rows = [("u1", "alpha alpha alpha"), ("u2", "alpha bravo zulu"), ("u3", "x")]
    lines = C.corpus_lines(topic_df(spark, [record(u, m) for u, m in rows]), STOP)
    vec = vectors_df(spark, [("alpha", (1, 0)), ("bravo", (1, 1)), ("charlie", (0, 1)),
                             ("delta", (-1, 0)), ("echo", (2, 0)), ("zero", (0, 0))])
    run = RP.generate_report(lines, vec, k=3)
    rep = sorted(run.report.collect(), key=lambda r: r.id)
    assert [(r.id, r.artifact_url, r.Keywords) for r in rep] == [
        (1, "u1", "alpha"), (2, "u2", "alpha"), (3, "u2", "bravo")]
    assert rep[0].Result == rep[1].Result == {"synonym_1": "echo", "synonym_2": "bravo",
                                              "synonym_3": "charlie"}
    assert {tuple(r) for r in run.unknown.collect()} == {("u2", "zulu")}


def test_report_documents_fold_ranks(spark):
    nb = spark.createDataFrame([("w", 2, "b", 0.5), ("w", 1, "a", 0.9), ("v", 1, "c", 0.1)],
                               "keyword string, rank int, synonym string, similarity double")
    docs = {r.Keywords: r.Result for r in RP.report_documents(nb).collect()}
    assert docs == {"w": {"synonym_1": "a", "synonym_2": "b"}, "v": {"synonym_1": "c"}}
    assert nb.where(F.col("rank") > 5).count() == 0


def test_report_diff_names_neighbours_that_entered_or_left(spark):
    older = vectors_df(spark, [("alpha", (1, 0)), ("bravo", (1, 0.1)), ("charlie", (0, 1))])
    newer = vectors_df(spark, [("alpha", (1, 0)), ("bravo", (0, 1)), ("charlie", (1, 0.1)), ("delta", (1, 2))])
    keywords = spark.createDataFrame([("u1", "alpha"), ("u2", "alpha"), ("u1", "delta"), ("u1", "unknown")],
                                     "artifact_url string, keyword string")
    got = {tuple(r) for r in RP.report_diff(keywords, older, newer, 1).collect()}
    assert got == {(u, "alpha", w, c, 1) for u in ("u1", "u2") for w, c in (("bravo", "left"), ("charlie", "entered"))} \
        | {("u1", "delta", "bravo", "entered", 1)}
    same = RP.report_diff(keywords, newer, newer, 2)
    assert same.count() == 0
