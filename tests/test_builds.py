"""Builds, pauses, stack traces, trends and phrases on small made-up logs."""

from __future__ import annotations

import datetime as dt
import json
import random
from pathlib import Path

import numpy as np
import pytest

from cilex import schema as S
from cilex.operators import builds as B
from cilex.operators import model as M
from cilex.operators import search as SE
from cilex.operators import timeline as TL
from cilex.plans import jobs as J
from cilex.session import stored
from cilex.sources import topic as TS
from tests.builders import topic_df, vectors_df

T0 = dt.datetime(2026, 3, 1, 10, 0, 0)


def hits_df(spark, lines, url="u", build=1, host="h"):
    """Index hits of one artifact from (seconds after T0, message) pairs; a made-up job."""
    rows = [(f"d{url}{i}", i, "ix", T0, (None if s is None else T0 + dt.timedelta(seconds=s), m,
             ("job", build, "FAILURE", ("console.log", url)), host)) for i, (s, m) in enumerate(lines)]
    return spark.createDataFrame(rows, S.INDEX_HIT)


def results_df(spark, outcomes):
    """Build results from (job, build, result) triples."""
    rows = [(j, b, r, r != "SUCCESS") for j, b, r in outcomes]
    return spark.createDataFrame(rows, "job_name string, build long, result string, failed boolean")


def test_stability_across_build_ranges(spark):
    rng = random.Random(3)
    # Build numbers spread over many ranges, with long unbroken stretches.
    outcomes = {}
    for job in "abcd":
        result = "SUCCESS"
        for build in sorted(rng.sample(range(20_000), 60)):
            if rng.random() < 0.2:
                result = rng.choice(["SUCCESS", "FAILURE", "ABORTED"])
            outcomes[(job, build)] = result
    outcomes[("e", 5)] = "FAILURE"
    got = {r.job_name: r for r in B.job_stability(
        results_df(spark, [(j, b, r) for (j, b), r in outcomes.items()])).collect()}
    for job in "abcde":
        runs = [(b, r != "SUCCESS") for (j, b), r in sorted(outcomes.items()) if j == job]
        flips = sum(x[1] != y[1] for x, y in zip(runs, runs[1:]))
        since = None
        for b, bad in runs:
            since = (b if since is None else since) if bad else None
        r = got[job]
        assert (r.builds, r.failed, r.flips, r.last_build, r.failing_since) == (
            len(runs), sum(bad for _, bad in runs), flips, runs[-1][0], since)


def test_pauses_across_hours_and_repeated_hits(spark):
    rng = random.Random(5)
    lines = [(rng.choice([rng.randrange(40_000), rng.randrange(600)]), f"m{i}") for i in range(80)] + [(None, "undated")]
    hits = hits_df(spark, lines)
    got = [(r.rank, r.message, r.next_message, r.pause_us)
           for r in TL.slowest_build_steps(hits.union(hits.limit(30)), k=7).orderBy("rank").collect()]
    ordered = sorted((s, i, m) for i, (s, m) in enumerate(lines) if s is not None)
    pauses = sorted((-(b[0] - a[0]), a[:2], a[2], b[2]) for a, b in zip(ordered, ordered[1:]))[:7]
    assert got == [(n, a, b, -p * 1_000_000) for n, (p, _, a, b) in enumerate(pauses, start=1)]


def test_trace_runs_over_the_border_of_an_hour(spark):
    frame = "2026-03-01 10:00:00  at a.b(C.java:{})"
    lines = [(3590, "boom"), (3595, frame.format(1)), (3605, frame.format(22)), (7300, None), (11000, frame.format(3)),
             (11001, "done"), (11002, frame.format(4)), (14500, "other"), (14501, frame.format(5))]
    got = {r.trace: (r.occurrences, r.builds, r.jobs) for r in TL.recurring_stack_traces(hits_df(spark, lines)).collect()}
    one = "at a.b(C.java)"
    assert got == {"\n".join([one] * 3): (1, 1, 1), one: (2, 1, 1)}


def test_new_failure_lines_ignore_numbers_and_keep_case(spark):
    rows = [("j", 1, "SUCCESS", "took 5 ms"), ("j", 2, "FAILURE", "took 99 ms"), ("j", 2, "", " Took 99 ms "),
            ("j", 2, "", "Took 1 ms"), ("k", 1, "", "took 5 ms"), (None, 1, "", "x"), ("j", None, "", "x")]
    lines = spark.createDataFrame([(0, i, "u", *r) for i, r in enumerate(rows)],
                                  "partition int, offset long, artifact_url string, job_name string, build long, "
                                  "result string, cleaned_message string")
    got = {tuple(r) for r in B.new_failure_lines(lines).collect()}
    assert got == {("j", 2, "Took # ms", 2, 0, 2, 1), ("k", 1, "took # ms", 1, 0, 4, 0)}


def test_running_builds_over_quiet_hours(spark):
    hits = (hits_df(spark, [(0, "a"), (4 * 3600, "b")], url="x", build=1)
            .union(hits_df(spark, [(1800, "a"), (3599.999999, "b")], url="y", build=2))
            .union(hits_df(spark, [(4 * 3600, "a")], url="z", build=3)))
    got = [(r.hour.hour, r.builds, r.peak, r.peak_at.minute) for r in B.peak_running_builds(hits).orderBy("hour").collect()]
    assert got == [(10, 2, 2, 30), (11, 1, 1, 0), (12, 1, 1, 0), (13, 1, 1, 0), (14, 2, 2, 0)]


def test_hosts_against_their_jobs(spark):
    def value(build, host, result):
        # A made-up record without artifacts: it names a build all the same.
        return json.dumps({"ci_job": {"name": "j", "build": build, "result": result}, "host": host})

    topic = topic_df(spark, [value(1, "a", "FAILURE"), value(2, "a", "FAILURE"), value(3, "b", "SUCCESS"),
                             value(4, 7.50, "SUCCESS"), value(5, "b", None), value(1, "", "ABORTED")])
    got = {r.host: (r.builds, r.failed, r.expected, r.ratio)
           for r in B.suspect_hosts(B.build_hosts(topic, hits_df(spark, []))).collect()}
    assert got == {"a": (2, 2, 1.0, 2.0), "b": (1, 0, 0.5, 0.0), "7.5": (1, 0, 0.5, 0.0)}


def joined(words, phrases):
    out, i = [], 0
    while i < len(words):
        if tuple(words[i:i + 2]) in phrases:
            out.append("_".join(words[i:i + 2]))
            i += 2
        else:
            out.append(words[i])
            i += 1
    return out


def test_alignment_undoes_a_rotation(spark):
    rng = np.random.default_rng(2)
    old = rng.normal(size=(150, 100))
    turn, _ = np.linalg.qr(rng.normal(size=(100, 100)))
    new = old @ turn * rng.uniform(0.1, 9, size=(150, 1))
    older = vectors_df(spark, [(f"w{i}", v) for i, v in enumerate(old[:140])] + [("zero", [0.0] * 100)])
    newer = vectors_df(spark, [(f"w{i}", v) for i, v in enumerate(new)] + [("zero", [1.0] * 100), ("bad", [1.0])])
    got = {r.word: r for r in M.align_versions(newer, older).collect()}
    assert len(got) == 151
    assert all(got[f"w{i}"].similarity > 1 - 1e-6 for i in range(140))
    assert got["w145"].similarity is None and got["zero"].similarity is None
    lengths = [np.linalg.norm(got[f"w{i}"].vector) / np.linalg.norm(new[i]) for i in range(150)]
    assert np.allclose(lengths, 1, atol=1e-6)
    with pytest.raises(ValueError):
        M.align_versions(newer, vectors_df(spark, [("other", [1.0] * 100)]))


def test_search_finds_the_closest_line_of_each_artifact(spark):
    vectors = vectors_df(spark, [("disk", [1, 0]), ("full", [0, 1]), ("space", [0.9, 0.1])])
    rows = [("a", "disk full"), ("a", "DISK"), ("b", "space 1234"), ("c", "unknown words"), ("d", "full full disk")]
    lines = spark.createDataFrame([(0, i, u, m) for i, (u, m) in enumerate(rows)],
                                  "partition int, offset long, artifact_url string, cleaned_message string")
    got = [(r.rank, r.artifact_url, r.offset, r.similarity)
           for r in SE.search_similar_failures(lines, vectors, "Disk", []).orderBy("rank").collect()]
    assert got == [(1, "a", 1, 1.0), (2, "b", 2, 0.993884), (3, "d", 4, 0.447214)]
    with pytest.raises(ValueError):
        SE.search_similar_failures(lines, vectors, "nothing known", [])


def test_search_keeps_each_line_as_one_row_until_its_words_meet_the_model(spark, monkeypatch):
    kept = []

    def store(rows, name):
        # Nothing is shuffled before the lines are written.
        assert name != "line-words" or "Exchange" not in rows._jdf.queryExecution().executedPlan().toString()
        kept.append(stored(rows, name))
        return kept[-1]

    monkeypatch.setattr(SE, "stored", store)
    vectors = vectors_df(spark, [("disk", [1, 0]), ("full", [0, 1])])
    # Made-up lines: repeated, without an artifact, without text, empty, and copies of one position.
    rows = [(0, "a", "disk full disk full"), (1, "a", "disk full disk full"), (2, None, "full disk disk disk"),
            (3, "b", None), (4, "c", ""), (5, "d", "disk full disk full"), (5, "d", "disk full disk full")]
    lines = spark.createDataFrame([(0, *r) for r in rows],
                                  "partition int, offset long, artifact_url string, cleaned_message string")
    found = SE.search_similar_failures(lines, vectors, "disk", [])
    got = sorted((r.rank, r.artifact_url, r.offset, r.similarity) for r in found.collect())
    assert got == [(1, None, 2, 0.948683), (2, "a", 0, 0.707107), (3, "d", 5, 0.707107), (3, "d", 5, 0.707107)]
    assert len(kept) == 3 and all(table.count() <= len(rows) for table in kept)


def test_nightly_report_checks_before_it_writes(spark, scratch):
    hits = hits_df(spark, [(0, "disk full again"), (60, "disk"), (None, "undated")])
    day = dt.date(2026, 3, 1)
    versions = vectors_df(spark, [("disk", [1, 0]), ("full", [0, 1])], day)
    sent = []
    for channel, date in (("elk", day), (None, day), ("ELK", dt.date(2026, 3, 2))):
        with pytest.raises((ValueError, LookupError)):
            J.nightly_report(hits, [], versions, date, channel, f"{scratch}/no", send=sent.append)
    assert not sent and not (Path(scratch) / "no").exists()
    report = J.nightly_report(hits, [], versions, day, "Excel", f"{scratch}/run", send=sent.append)
    assert [(r.id, r.Keywords, r.Result) for r in report.orderBy("id").collect()] == [
        (1, "disk", {"synonym_1": "full"}), (2, "full", {"synonym_1": "disk"})]
    assert sent[0].count() == 2
    assert {r.keyword for r in spark.read.parquet(f"{scratch}/run/unknown_keywords").collect()} == {"again"}
    assert spark.read.option("header", True).csv(f"{scratch}/run/report_table").count() == 2
    empty = J.nightly_report(hits, [], versions, day, "ELK", f"{scratch}/none", start="2027-01-01 00:00:00")
    assert empty.count() == 0


def test_rejects_and_lines_come_from_one_read(spark, scratch):
    topic = topic_df(spark, ["{bad", json.dumps({"ci_job": {"artifacts": {}}, "message": "m"}), None])
    decoded = TS.store_decoded(topic, f"{scratch}/decoded")
    assert {(r.offset, r.reason, r.raw) for r in TS.rejected_records(decoded).collect()} == {
        (r.offset, r.reason, r.raw) for r in TS.split_invalid_records(topic).collect()}
    assert [r.message for r in decoded.where("status = 'ok'").collect()] == ["m"]
