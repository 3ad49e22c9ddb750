"""Sums of word vectors over texts, in groups that get each vector once."""

from __future__ import annotations

import numpy as np

from cilex.operators import word_sums as WS
from tests.builders import vectors_df


def test_sums_equal_a_join(spark, monkeypatch):
    _check_sums(spark, monkeypatch)


def test_sums_of_a_model_in_parts_equal_a_join(spark, monkeypatch):
    monkeypatch.setattr(WS, "word_parts", lambda *size: 3)
    _check_sums(spark, monkeypatch)


def test_long_texts_do_not_send_the_whole_model_to_each_group():
    rows, texts, words, groups = 360_000_000, 300_000, 1_200_000, 360
    parts = WS.word_parts(rows, texts, words, groups)
    assert words * -(-groups // parts) + 2 * texts * parts < words * groups / 8
    # Short texts would exchange more sums than vectors, so the model stays in one part.
    assert WS.word_parts(480_000_000, 60_000_000, 1_200_000, 480) == 1


def _check_sums(spark, monkeypatch):
    monkeypatch.setattr(WS, "GROUP_ROWS", 40)
    monkeypatch.setattr(WS, "_ROWS_AT_ONCE", 7)
    rng = np.random.default_rng(3)
    model = [(f"w{i}", tuple(float(x) for x in rng.integers(-9, 9, 4))) for i in range(20)] + [("w3", (1.0, 2.0, 3.0, 4.0))]
    counts = [(f"t{t}", f"w{w}", int(rng.integers(1, 5))) for t in range(30) for w in rng.choice(30, 9, replace=False)]
    counts += [("none", "unknown", 2), ("empty", None, 0)]
    expected = {}
    for text, word, n in counts:
        for _, vector in (m for m in model if m[0] == word):
            total, known = expected.get(text, (np.zeros(4), 0))
            expected[text] = (total + n * np.array(vector), known + n)
    table = spark.createDataFrame(counts, "id string, word string, count long")
    got = {r.id: (r.vector, r.known) for r in WS.summed_vectors(table, vectors_df(spark, model)).collect()}
    assert got == {t: (v.tolist(), known) for t, (v, known) in expected.items()}
