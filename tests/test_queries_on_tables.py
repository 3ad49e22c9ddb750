"""Queries without reference SQL, checked on the test tables against
brute force, exact counts or exact round trips."""

from __future__ import annotations

import json

import duckdb
import numpy as np
from pyspark.sql import functions as F

from cilex.plans import queries as Q
from tests.conftest import data_dir


def test_approx_distinct_tokens_within_five_percent(spark):
    folder = data_dir("sf0.01")
    est = Q.approx_distinct_tokens(spark, folder).first()
    kdf = Q.keyword_document_frequency(spark, folder)
    exact_all = kdf.count()
    exact_frequent = kdf.where(F.col("occurrences") >= 3).count()
    assert abs(est.distinct_words - exact_all) <= 0.05 * exact_all
    assert abs(est.frequent_words - exact_frequent) <= 0.05 * exact_frequent


def test_approx_nearest_words_recall(spark):
    from cilex.operators import neighbours as NB

    folder = data_dir("sf0.1")
    exact = {(r.keyword, r.synonym) for r in Q.nearest_words(spark, folder).collect()}
    got = NB.approx_nearest_words(Q.model(spark, folder), 10).collect()
    pairs = {(r.keyword, r.synonym) for r in got}
    assert len(pairs & exact) / len(exact) >= 0.9
    exact_sim = {(r.keyword, r.synonym): r.similarity for r in Q.nearest_words(spark, folder).collect()}
    for r in got:
        if (r.keyword, r.synonym) in exact_sim:
            assert abs(r.similarity - exact_sim[(r.keyword, r.synonym)]) < 1e-6


def _model(folder):
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT word, vector FROM read_parquet('{folder}/model_vectors.parquet') "
        f"WHERE model_date = (SELECT max(model_date) FROM read_parquet('{folder}/model_vectors.parquet'))"
    ).fetchall()
    words = [r[0] for r in rows]
    mat = np.array([r[1] for r in rows], dtype=np.float64)
    return words, mat


def test_synonym_clusters_equal_union_find(spark):
    folder = data_dir("sf0.1")
    words, mat = _model(folder)
    norms = np.linalg.norm(mat, axis=1)
    unit = mat / np.where(norms > 0, norms, 1)[:, None]
    sim = unit @ unit.T
    parent = list(range(len(words)))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for i, j in zip(*np.nonzero(np.triu(sim, 1) >= 0.9)):
        a, b = find(i), find(j)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = {}
    for i, w in enumerate(words):
        groups.setdefault(find(i), []).append(w)
    want = {w: (min(g), len(g)) for g in groups.values() for w in g}
    got = {r.word: (r.cluster, r.size) for r in Q.synonym_clusters(spark, folder).collect()}
    assert got == want
    assert any(size > 1 for _, size in want.values())


def test_training_vocabulary_and_repeatability(spark):
    folder = data_dir("sf0.001")
    vocab = {r.word for r in Q.vocabulary(spark, folder).collect()}
    a = {r.word: r.vector for r in Q.train_embeddings(spark, folder).collect()}
    b = {r.word: r.vector for r in Q.train_embeddings(spark, folder).collect()}
    assert set(a) == vocab and a == b
    assert all(len(v) == 100 and all(np.isfinite(v)) for v in a.values())


def test_inferred_schema_lists_record_fields(spark):
    folder = data_dir("sf0.01")
    row = Q.infer_log_schema(spark, folder).first()
    assert row.schema.startswith("OBJECT<") and "message: " in row.schema
    assert "ci_job: OBJECT<artifacts: OBJECT<name: STRING, original_url: STRING>, build: BIGINT" in row.schema
    total = Q.count_records(spark, folder).first().records
    assert 0.2 * total < row.records < 0.4 * total


def test_report_payloads_round_trip(spark):
    folder = data_dir("sf0.01")
    report = {r.id: (r.artifact_url, r.Keywords, dict(r.Result))
              for r in Q.generate_report(spark, folder).collect()}
    topic = {}
    for r in Q.publish_report_topic(spark, folder).collect():
        v = json.loads(r.value)
        assert r.key.decode() == str(v["id"])
        topic[v["id"]] = (v["artifact_url"], v["Keywords"], v["Result"])
    assert topic == report
    index = {}
    for r in Q.publish_report_index(spark, folder).collect():
        body = json.loads(r.body)
        assert set(body) == {"Keywords", "Result"} and r.doc_type == "log"
        index[r.doc_id] = (report[r.doc_id][0], body["Keywords"], body["Result"])
    assert index == report
    assert len({r.index_name for r in Q.publish_report_index(spark, folder).collect()}) == 1


def test_nightly_extract_round_trip(spark):
    folder = data_dir("sf0.01")
    hits = spark.read.parquet(f"{folder}/indexed_logs.parquet")
    last = hits.agg(F.max("source.logged_at").alias("m")).first().m
    got = {(r.index_name, r.doc_id): (r.key, json.loads(r.value))
           for r in Q.nightly_log_extract(spark, folder).collect()}
    assert got
    src = {(r.index_name, r.doc_id): r.source for r in hits.where(F.col("source").isNotNull()).collect()}
    for k, (key, value) in got.items():
        s = src[k]
        assert value.get("message") == s.message and value.get("host") == s.host
        assert value["logged_at"][:10] == str(s.logged_at)[:10] == str(last)[:10]
        url = s.ci_job.artifacts.original_url if s.ci_job and s.ci_job.artifacts else None
        assert key == (url.encode() if url is not None else None)
        if s.ci_job is not None:
            assert value["ci_job"].get("build") == s.ci_job.build
    day = {k for k, s in src.items() if s.logged_at is not None and str(s.logged_at)[:10] == str(last)[:10]}
    assert set(got) == day


def test_artifact_clusters_equal_union_find(spark):
    folder = data_dir("sf0.01")
    vecs = {r.artifact_url: np.array(r.vector) for r in Q.artifact_vectors(spark, folder).collect()}
    urls = sorted(vecs)
    mat = np.stack([vecs[u] for u in urls])
    norms = np.linalg.norm(mat, axis=1)
    unit = mat / np.where(norms > 0, norms, 1)[:, None]
    sim = unit @ unit.T
    parent = list(range(len(urls)))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for i, j in zip(*np.nonzero(np.triu(sim, 1) >= 0.98)):
        a, b = find(i), find(j)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = {}
    for i, u in enumerate(urls):
        groups.setdefault(find(i), []).append(u)
    want = {u: (min(g), len(g)) for g in groups.values() for u in g}
    got = {r.artifact_url: (r.cluster, r.size) for r in Q.artifact_clusters(spark, folder).collect()}
    assert got == want
