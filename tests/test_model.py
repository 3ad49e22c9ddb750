"""Training, the dated model store, and model checks."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from cilex.operators import corpus as C
from cilex.operators import model as M
from cilex.operators import vocab as V
from tests.builders import record, topic_df, vectors_df

D1, D2 = dt.date(2026, 3, 4), dt.date(2026, 3, 9)


def small_corpus(spark):
    words = ["timeout", "connect", "refused", "retrying", "socket", "gateway", "failure", "build"]
    rows = []
    for i in range(120):
        msg = " ".join(words[(i + j) % len(words)] for j in range(6)) + f" once{i}"
        rows.append((f"https://ci.invalid/j/{i % 9}/artifact/console.log", msg))
    rows.append(("https://ci.invalid/j/x/artifact/console.log", "twice twice rare"))
    return topic_df(spark, [record(u, m) for u, m in rows])


def test_vocabulary_and_training(spark):
    topic = small_corpus(spark)
    lines = C.corpus_lines(topic, [])
    vocab = {r.word for r in V.vocabulary(lines, 3).collect()}
    assert "twice" not in vocab and "timeout" in vocab and "once5" not in vocab
    corpus = C.features_of(lines)
    a = {r.word: r.vector for r in M.train_embeddings(corpus).collect()}
    assert set(a) == vocab
    assert all(len(v) == 100 for v in a.values())
    b = {r.word: r.vector for r in M.train_embeddings(corpus.repartition(5)).collect()}
    assert a == b
    sentences = C.training_sentences(lines, span=7)
    assert sentences.count() > corpus.count()
    c = {r.word: r.vector for r in M.train_embeddings(sentences).collect()}
    d = {r.word: r.vector for r in M.train_embeddings(sentences.repartition(3)).collect()}
    assert set(c) == vocab and c == d


def test_training_in_parts_is_repeatable_and_groups_words_by_use(spark):
    rng = np.random.default_rng(3)
    # Made-up text: every sentence uses the words of one of four topics.
    rows = [(f"u{i}", [f"topic{i % 4}word{w}" for w in rng.integers(0, 10, 40)]) for i in range(1600)]
    corpus = spark.createDataFrame(rows, "artifact_url string, features array<string>").repartition(8)
    first, again = ({r.word: r.vector for r in M.train_embeddings(c, num_partitions=3).collect()}
                    for c in (corpus, corpus.repartition(5)))
    assert first == again and len(first) == 40
    words = sorted(first)
    units = np.array([first[w] for w in words])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    near = np.argsort(-(units @ units.T), axis=1)[:, 1:6]
    assert np.mean([words[j][:6] == w[:6] for w, js in zip(words, near) for j in js]) > 0.9


def test_empty_vocabulary_is_an_error(spark):
    corpus = spark.createDataFrame([("u", ["once", "only"])], "artifact_url string, features array<string>")
    with pytest.raises(M.EmptyVocabularyError):
        M.train_embeddings(corpus)


def test_save_replaces_one_date_only(spark, scratch):
    root = f"{scratch}/store"
    M.save_model_version(vectors_df(spark, [("a", (1, 0)), ("b", (0, 1))]), root, D1)
    M.save_model_version(vectors_df(spark, [("c", (1, 1))]), root, D2)
    M.save_model_version(vectors_df(spark, [("d", (2, 2))]), root, D1)
    store = M.model_store(spark, root)
    got = sorted((r.model_date, r.word) for r in store.collect())
    assert got == [(D1, "d"), (D2, "c")]
    assert [r.word for r in M.load_model_version(store, D2).collect()] == ["c"]
    with pytest.raises(M.ModelVersionNotFound, match="2026-03-14"):
        M.load_model_version(store, "2026-03-14")


def test_model_checks(spark):
    rows = [(D1, "ok", [1.0] * 100), (D1, "short", [1.0] * 3), (D1, "nan", [float("nan")] + [0.0] * 99),
            (D1, "zero", [0.0] * 100), (D2, "ok", [1.0] * 100), (D2, "new", [2.0] * 100)]
    vs = spark.createDataFrame(rows, "model_date date, word string, vector array<float>")
    probs = {(r.model_date, r.word): r.problem for r in M.validate_model_vectors(vs).collect()}
    assert probs == {(D1, "short"): "wrong_dimension", (D1, "nan"): "non_finite", (D1, "zero"): "zero_vector"}
    lv = {r.model_date: (r.words, r.min_dimension, r.max_dimension, r.zero_vectors)
          for r in M.list_model_versions(vs).collect()}
    assert lv == {D1: (4, 3, 100, 1), D2: (2, 100, 100, 0)}
    diff = {(r.word, r.change) for r in M.model_vocabulary_diff(vs, D1, D2).collect()}
    assert diff == {("new", "added"), ("short", "removed"), ("nan", "removed"), ("zero", "removed")}
    assert vs.where(F.col("word") == "ok").count() == 2


def test_neighbours_agree_with_mllib_synonyms(spark):
    from pyspark.ml.feature import Word2Vec
    from pyspark.ml.functions import vector_to_array

    from cilex.operators import neighbours as NB

    lines = C.corpus_lines(small_corpus(spark), [])
    corpus = C.features_of(lines).orderBy("artifact_url").coalesce(1)
    model = Word2Vec(vectorSize=20, minCount=3, seed=10, inputCol="features",
                     outputCol="v").fit(corpus)
    vectors = model.getVectors().select("word", vector_to_array("vector", "float32").alias("vector"))
    ours = {}
    for r in NB.nearest_words(vectors, 5).collect():
        ours.setdefault(r.keyword, {})[r.rank] = (r.synonym, r.similarity)
    for word in ours:
        theirs = model.findSynonymsArray(word, 5)
        assert [w for w, _ in theirs] == [ours[word][i][0] for i in range(1, len(theirs) + 1)]
        for (_, s), i in zip(theirs, range(1, 6)):
            assert abs(s - ours[word][i][1]) < 1e-5
