"""Streaming jobs: resume after restarts and agree with the batch jobs."""

from __future__ import annotations

from pyspark.sql import functions as F

from cilex import schema as S
from cilex.operators import corpus as C
from cilex.operators import report as RP
from cilex.operators import vocab as V
from cilex.streaming import queries as SQ
from cilex.streaming import jobs as SJ
from tests.conftest import data_dir
from tests.builders import record, topic_rows, vectors_df

STOP = ["the"]


def chunks(spark):
    msgs = [("u1", "connect timeout retry"), ("u2", "disk full again"), ("u1", "timeout again"),
            ("u3", "the build passed"), ("u2", " "), ("u1", "connect refused")]
    values = [record(u, m) for u, m in msgs] + ["{bad", record("x/xunit.xml", "skip me")]
    rows = topic_rows(values)
    return [spark.createDataFrame(rows[i:i + 2], S.TOPIC) for i in range(0, len(rows), 2)]


def land(parts, folder):
    for p in parts:
        p.coalesce(1).write.mode("append").parquet(folder)


def test_corpus_stream_resumes_without_loss_or_repeats(spark, scratch):
    parts = chunks(spark)
    src, out = f"{scratch}/in", f"{scratch}/out"
    land(parts[:2], src)
    q = SJ.stream_corpus(SJ.read_topic_files(spark, src, max_files_per_trigger=1),
                         f"{out}/lines", f"{out}/rejects", f"{out}/ckpt")
    q.awaitTermination()
    land(parts[2:], src)
    q = SJ.stream_corpus(SJ.read_topic_files(spark, src, max_files_per_trigger=1),
                         f"{out}/lines", f"{out}/rejects", f"{out}/ckpt")
    q.awaitTermination()
    got = sorted((r.offset, r.artifact_url, r.cleaned_message)
                 for r in SJ.read_lines_table(spark, f"{out}/lines").collect())
    whole = parts[0]
    for p in parts[1:]:
        whole = whole.union(p)
    want = sorted((r.offset, r.artifact_url, r.cleaned_message) for r in C.topic_lines(whole).collect())
    assert got == want
    rejects = spark.read.parquet(f"{out}/rejects").collect()
    assert [(r.offset, r.reason) for r in rejects] == [(6, "malformed")]


def test_vocabulary_stream_equals_batch_counts(spark, scratch):
    parts = chunks(spark)
    src, out = f"{scratch}/in", f"{scratch}/out"
    land(parts[:3], src)
    SJ.stream_vocabulary(SJ.read_topic_files(spark, src, max_files_per_trigger=1), STOP,
                         f"{out}/counts", f"{out}/ckpt").awaitTermination()
    land(parts[3:], src)
    SJ.stream_vocabulary(SJ.read_topic_files(spark, src, max_files_per_trigger=1), STOP,
                         f"{out}/counts", f"{out}/ckpt").awaitTermination()
    got = {tuple(r) for r in SJ.vocabulary_from_updates(spark, f"{out}/counts").collect()}
    whole = parts[0]
    for p in parts[1:]:
        whole = whole.union(p)
    want = {tuple(r) for r in V.keyword_document_frequency(C.corpus_lines(whole, STOP)).collect()}
    assert got == want


def test_report_stream_single_batch_equals_batch_report(spark, scratch):
    parts = chunks(spark)
    src, out = f"{scratch}/in", f"{scratch}/out"
    land(parts, src)
    import datetime as dt
    d = dt.date(2026, 3, 9)
    vs = vectors_df(spark, [("connect", (1, 0)), ("timeout", (1, 1)), ("again", (0, 1)), ("disk", (1, 2))], d)
    SJ.stream_report(SJ.read_topic_files(spark, src), vs, d, STOP, f"{out}/report",
                     f"{out}/ckpt").awaitTermination()
    got = {(r.id, r.artifact_url, r.Keywords, tuple(sorted(r.Result.items())))
           for r in SJ.read_report_table(spark, f"{out}/report").collect()}
    whole = parts[0]
    for p in parts[1:]:
        whole = whole.union(p)
    batch = RP.generate_report(C.corpus_lines(whole, STOP), vs.select("word", "vector"), 10).report
    want = {(r.id, r.artifact_url, r.Keywords, tuple(sorted(r.Result.items()))) for r in batch.collect()}
    assert got == want and len(got) > 0


def test_report_stream_reports_each_batch_alone(spark, scratch):
    import datetime as dt

    first = [record("u1", "connect timeout retry"), record("u2", "disk full again")]
    second = [record("u1", "timeout again connect"), record("u3", "disk disk timeout")]
    parts = [spark.createDataFrame(topic_rows(first), S.TOPIC),
             spark.createDataFrame(topic_rows(second, start=2), S.TOPIC)]
    src, out = f"{scratch}/in", f"{scratch}/out"
    land(parts, src)
    d = dt.date(2026, 3, 9)
    vs = vectors_df(spark, [("connect", (1, 0)), ("timeout", (1, 1)), ("again", (0, 1)), ("disk", (1, 2))], d)
    SJ.stream_report(SJ.read_topic_files(spark, src, max_files_per_trigger=1), vs, d, STOP,
                     f"{out}/report", f"{out}/ckpt").awaitTermination()
    got = {}
    for r in SJ.read_report_table(spark, f"{out}/report").collect():
        got.setdefault(r.batch_id, set()).add((r.id, r.artifact_url, r.Keywords, tuple(sorted(r.Result.items()))))
    assert sorted(got) == [0, 1]
    by_batch = {}
    for b, part in enumerate(parts):
        rep = RP.generate_report(C.corpus_lines(part, STOP), vs.select("word", "vector"), 10).report
        by_batch[b] = {(r.id, r.artifact_url, r.Keywords, tuple(sorted(r.Result.items()))) for r in rep.collect()}
    # Files are picked up in modification order, one per batch.
    assert sorted(got.values(), key=len) == sorted(by_batch.values(), key=len)
    assert all(min(i for i, *_ in rows) == 1 for rows in got.values() if rows)


def test_registered_streams_read_any_topic_table(spark, scratch):
    """One file, a folder of part files and a topic without valid records."""
    tables = data_dir("sf0.001")
    topic = spark.read.parquet(f"{tables}/log_messages.parquet")
    for name in ("stop_words", "model_vectors"):
        for kind in ("parts", "broken"):
            spark.read.parquet(f"{tables}/{name}.parquet").write.parquet(f"{scratch}/{kind}/{name}.parquet")
    topic.repartition(3).write.parquet(f"{scratch}/parts/log_messages.parquet")
    topic.limit(3).withColumn("value", F.lit(b"{")).write.parquet(f"{scratch}/broken/log_messages.parquet")
    whole = sorted(map(tuple, SQ.stream_vocabulary(spark, tables).collect()))
    assert whole and whole == sorted(map(tuple, SQ.stream_vocabulary(spark, f"{scratch}/parts").collect()))
    lines = SQ.stream_corpus(spark, tables)
    assert lines.count() == SQ.stream_corpus(spark, f"{scratch}/parts").count() > 0
    for query in (SQ.stream_vocabulary, SQ.stream_corpus, SQ.stream_report):
        assert query(spark, f"{scratch}/broken").collect() == []


def test_a_batch_from_one_file_is_dealt_to_several_tasks(spark, scratch):
    rows = topic_rows([record(f"u{i}", f"line {i} of the log") for i in range(200)])
    land([spark.createDataFrame(rows, S.TOPIC)], f"{scratch}/in")
    SJ.stream_corpus(SJ.read_topic_files(spark, f"{scratch}/in"), f"{scratch}/lines", f"{scratch}/rejects",
                     f"{scratch}/checkpoint").awaitTermination()
    lines = SJ.read_lines_table(spark, f"{scratch}/lines")
    assert lines.count() == 200
    assert lines.select(F.input_file_name()).distinct().count() > 4


def test_a_reported_batch_is_read_once_and_not_kept(spark, scratch, monkeypatch):
    rows = topic_rows([record("u1", "connect timeout retry")] * 3)
    land([spark.createDataFrame(rows, S.TOPIC)], f"{scratch}/in")
    vs = vectors_df(spark, [("connect", [1.0, 0.0]), ("retry", [1.0, 1.0])]).withColumn("model_date", F.lit("2026-01-02").cast("date"))
    kept = []
    report = RP.generate_report

    def watched(lines, vectors, k):
        kept.append("InMemoryRelation" in lines._jdf.queryExecution().withCachedData().toString())
        return report(lines, vectors, k)
    monkeypatch.setattr(RP, "generate_report", watched)
    SJ.stream_report(SJ.read_topic_files(spark, f"{scratch}/in"), vs, "2026-01-02", STOP, f"{scratch}/report",
                     f"{scratch}/checkpoint").awaitTermination()
    assert kept == [False]
    assert SJ.read_report_table(spark, f"{scratch}/report").count() == 2
