"""Files, index hits, snapshots, run requests and report sinks."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from cilex.operators import corpus as C
from cilex.operators import requests as RQ
from cilex.sources import files as FL
from cilex.sources import index as IX
from cilex.sources import sinks as SK
from cilex.sources import snapshot as SN
from tests.builders import record

REPORT_SCHEMA = "id bigint, artifact_url string, Keywords string, Result map<string,string>"


def report(spark):
    return spark.createDataFrame(
        [(1, "u,1", 'say "hi"', {"synonym_1": "a", "synonym_2": "b"}), (2, "u2", "w", {"synonym_1": "c"})],
        REPORT_SCHEMA)


def test_read_log_files_numbers_non_empty_lines(spark, scratch):
    values = [record("u", "first"), "", "{bad", record("u", "second")] + [record("u", f"m{i}") for i in range(50)]
    path = f"{scratch}/files"
    spark.createDataFrame([(v,) for v in values], "value string").coalesce(1).write.text(path)
    rows = sorted(FL.read_log_files(spark, path).collect(), key=lambda r: r.line_no)
    assert [r.line_no for r in rows] == list(range(1, len(values)))
    assert rows[0].message == "first" and rows[1].status == "malformed" and rows[2].message == "second"


def hits(spark):
    src = "struct<logged_at:timestamp,message:string,ci_job:struct<name:string,build:bigint,result:string,artifacts:struct<name:string,original_url:string>>,host:string>"
    t = dt.datetime(2026, 3, 2, 10, 0, 0)
    job = ("j", 1, "FAILURE", ("console.log", "https://ci.invalid/j/1/artifact/console.log"))
    rows = [("d1", 2, "ci-logs-2026.03.02", t, (t, "second line", job, "h")),
            ("d0", 1, "ci-logs-2026.03.02", t, (t, "first line", job, "h")),
            ("d0", 1, "ci-logs-2026.03.02", t, (t, "first line", job, "h")),
            ("d2", 3, "ci-logs-2026.03.02", t, None),
            ("d3", 4, "ci-logs-2026.03.02", t, (None, "early line", job, "h")),
            ("d4", 5, "ci-logs-2026.03.02", t, (t, "no job", None, "h"))]
    return spark.createDataFrame(rows, f"doc_id string, seq_no bigint, index_name string, indexed_at timestamp, source {src}")


def test_index_corpus_and_extract(spark):
    h = hits(spark)
    corpus = C.prepare_index_corpus(h, []).collect()
    assert [r.features for r in corpus] == [["early", "line", "first", "line", "second", "line"]]
    ex = IX.extract_logs(h, "2026-03-02 00:00:00", "2026-03-03 00:00:00")
    msgs = {r.doc_id: r for r in ex.messages.collect()}
    assert set(msgs) == {"d0", "d1", "d4"}
    body = json.loads(msgs["d0"].value.decode())
    assert body["logged_at"].startswith("2026-03-02T10:00:00") and body["ci_job"]["build"] == 1
    assert msgs["d4"].key is None
    assert ex.skipped.first().skipped_no_source == 1
    assert {r.reason for r in IX.rejected_hits(h).collect()} == {"no_source", "no_ci_job"}


def test_snapshot_preview(spark, scratch):
    h = hits(spark)
    h.write.parquet(SN.snapshot_location(scratch, "2026-03-02", "indexed_logs"))
    snap = SN.read_snapshot(spark, SN.snapshot_location(scratch, "2026-03-02", "indexed_logs"))
    out = SN.snapshot_preview(snap, ["seq_no", "doc_id", "index_name"], 3, show_schema=False).collect()
    assert [r.doc_id for r in out] == ["d0", "d0", "d1"]


def test_index_requests_and_delivery(spark, scratch):
    req = SK.index_requests(report(spark), "synonyms", dt.datetime(2026, 3, 15, 4, 5, 6))
    rows = sorted(req.collect(), key=lambda r: r.doc_id)
    assert rows[0].index_name == "synonyms-2026-03-15-04-05-06" and rows[0].doc_type == "log"
    assert json.loads(rows[0].body) == {"Keywords": 'say "hi"', "Result": {"synonym_1": "a", "synonym_2": "b"}}
    out = f"{scratch}/sent"
    os.makedirs(out)

    def transport(lines):
        # Stands in for the index's bulk endpoint: each call leaves a file.
        import uuid
        with open(f"{out}/{uuid.uuid4().hex}.ndjson", "w") as fh:
            fh.write("\n".join(lines))
        return {"errors": False}
    SK.deliver(req, transport, batch_size=1)
    sent = [ln for f in os.listdir(out) for ln in open(f"{out}/{f}").read().split("\n")]
    assert len(os.listdir(out)) == 2 and len(sent) == 4

    def refusing(lines):
        return {"errors": True}
    with pytest.raises(Exception):
        SK.deliver(req, refusing)


def test_topic_messages_and_wide_table(spark, scratch):
    msgs = {r.key: json.loads(r.value) for r in SK.topic_messages(report(spark)).collect()}
    assert msgs[b"2"] == {"id": 2, "artifact_url": "u2", "Keywords": "w", "Result": {"synonym_1": "c"}}
    wide = SK.wide_report(report(spark), 3)
    assert wide.columns == ["id", "artifact_url", "keyword", "synonym_1", "synonym_2", "synonym_3"]
    SK.write_delimited(wide.coalesce(1), f"{scratch}/csv")
    back = spark.read.option("header", True).option("escape", '"').csv(f"{scratch}/csv")
    got = sorted(tuple(r) for r in back.collect())
    assert got[0] == ("1", "u,1", 'say "hi"', "a", "b", None)


def test_run_requests(spark):
    rows = [(1, "Kafka", "model_builder", None), (2, "Kafka", "report_generator", "2026-03-09"),
            (3, "Kafka", "report_generator", "2026-3-9"), (4, "kafka", "model_builder", None),
            (5, "Kafka", "report_generator ", None), (6, None, None, None),
            (7, "Kafka", "report_generator", "2026-03-10"), (8, "File", "model_builder", None)]
    req = spark.createDataFrame(rows, "request_id bigint, input_channel string, operation_type string, model_date string")
    vs = spark.createDataFrame([(dt.date(2026, 3, 9), "w", [1.0])], "model_date date, word string, vector array<float>")
    got = {r.request_id: (r.action, r.exit_code, r.reason, r.model_available)
           for r in RQ.validate_run_requests(req, vs).collect()}
    assert got == {
        1: ("build_model", 0, None, None), 2: ("generate_report", 0, None, True),
        3: ("generate_report", 0, None, False), 4: ("reject", 1, "unsupported_input_channel", None),
        5: ("reject", 1, "missing_or_unknown_operation", None), 6: ("reject", 1, "unsupported_input_channel", None),
        7: ("generate_report", 0, None, False), 8: ("reject", 1, "unsupported_input_channel", None)}


def test_load_records_and_nightly_extract(spark, scratch):
    from cilex.plans import jobs as J
    from cilex.sources import topic as TS

    recs = [{"message": "m", "ci_job": {"artifacts": {"original_url": "u"}}}, "{bad", None]
    dec = {r.offset: r.status for r in TS.decode_records(TS.load_records(spark, recs)).collect()}
    assert dec == {0: "ok", 1: "malformed", 2: "malformed"}
    out = f"{scratch}/topic"
    skipped = J.nightly_extract(hits(spark), "2026-03-02 00:00:00", "2026-03-03 00:00:00",
                                lambda m: m.write.parquet(out))
    assert skipped == 1 and spark.read.parquet(out).count() == 3


def test_build_model_sets_rejects_aside(spark, scratch):
    from cilex.operators import model as M
    from cilex.plans import jobs as J
    from tests.builders import topic_df

    values = [record(f"u{i % 3}", "alpha beta gamma delta " * 3) for i in range(30)] + ["{bad", "{}"]
    root = f"{scratch}/store"
    built = J.build_model(topic_df(spark, values), [], root, "2026-03-20").collect()
    assert {r.word for r in built} == {"alpha", "beta", "gamma", "delta"}
    rej = spark.read.parquet(f"{root}/_rejected/2026-03-20").collect()
    assert sorted(r.reason for r in rej) == ["malformed", "no_ci_job"]
    assert {r.word for r in M.model_store(spark, root).collect()} == {"alpha", "beta", "gamma", "delta"}


def test_bulk_files_pair_actions_with_bodies(spark, scratch):
    req = SK.index_requests(report(spark), "synonyms", dt.datetime(2026, 3, 15, 4, 5, 6))
    SK.write_bulk_files(req.coalesce(1), f"{scratch}/bulk")
    lines = [r.value for r in spark.read.text(f"{scratch}/bulk").collect()]
    assert len(lines) == 4
    for action, body in zip(lines[0::2], lines[1::2]):
        meta = json.loads(action)["index"]
        assert meta["_index"] == "synonyms-2026-03-15-04-05-06" and meta["_type"] == "log"
        assert set(json.loads(body)) == {"Keywords", "Result"}
