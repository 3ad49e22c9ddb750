"""Nearest neighbours, similar pairs and clusters against brute force."""

from __future__ import annotations

import re

import numpy as np
import pytest

from cilex.operators import graph as G
from cilex.operators import neighbours as NB
from tests.builders import vectors_df

SMALL = [("alpha", (1, 0)), ("bravo", (1, 1)), ("charlie", (0, 1)), ("delta", (-1, 0)),
         ("echo", (2, 0)), ("zero", (0, 0))]


def table(df):
    return {(r.keyword, r.rank): (r.synonym, round(r.similarity, 6)) for r in df.collect()}


def test_small_vectors(spark):
    v = vectors_df(spark, SMALL)
    got = table(NB.nearest_words(v, 3))
    assert [got[("alpha", i)] for i in (1, 2, 3)] == [("echo", 1.0), ("bravo", 0.707107), ("charlie", 0.0)]
    assert [got[("bravo", i)][0] for i in (1, 2, 3)] == ["alpha", "charlie", "echo"]
    assert [got[("zero", i)] for i in (1, 2, 3)] == [("alpha", 0.0), ("bravo", 0.0), ("charlie", 0.0)]
    five = table(NB.nearest_words(v, 10))
    assert len([k for k in five if k[0] == "alpha"]) == 5
    assert NB.word_synonyms(v, "missing", 3).count() == 0
    assert table(NB.word_synonyms(v, "alpha", 3)) == {k: x for k, x in got.items() if k[0] == "alpha"}


def brute(words, mat, k):
    m = mat / np.where(np.linalg.norm(mat, axis=1) > 0, np.linalg.norm(mat, axis=1), 1)[:, None]
    s = m @ m.T
    out = {}
    for i, w in enumerate(words):
        order = sorted((j for j in range(len(words)) if j != i), key=lambda j: (-s[i, j], words[j]))
        for r, j in enumerate(order[:k], start=1):
            out[(w, r)] = (words[j], round(float(s[i, j]), 6))
    return out


def random_vectors(n, d, seed, dup=0):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(8, d))
    mat = centres[rng.integers(0, 8, n)] + 0.3 * rng.normal(size=(n, d))
    mat[:3] = 0.0
    for i in range(dup):
        mat[10 + i] = mat[5]
    words = [f"w{i:04d}" for i in range(n)]
    return words, mat.astype(np.float32).astype(np.float64)


def test_blocked_search_equals_brute_force(spark):
    words, mat = random_vectors(300, 16, 1, dup=4)
    v = vectors_df(spark, list(zip(words, mat.tolist())))
    want = brute(words, mat, 7)
    for block in (4096, 37):
        assert table(NB.nearest_words(v, 7, block_rows=block)) == want


def test_approximate_search_recall(spark):
    words, mat = random_vectors(600, 16, 2)
    v = vectors_df(spark, list(zip(words, mat.tolist())))
    exact = {(w, s) for (w, _), (s, _) in brute(words, mat, 10).items()}
    got = NB.approx_nearest_words(v, 10).collect()
    pairs = {(r.keyword, r.synonym) for r in got}
    assert len(pairs & exact) / len(exact) >= 0.9
    nonzero = {w for w, row in zip(words, mat) if np.any(row)}
    assert {r.keyword for r in got} == nonzero
    m = {w: row for w, row in zip(words, mat)}
    for r in got[:200]:
        a, b = m[r.keyword], m[r.synonym]
        assert abs(r.similarity - a @ b / np.linalg.norm(a) / np.linalg.norm(b)) < 1e-6
    ranks = {}
    for r in got:
        ranks.setdefault(r.keyword, []).append(r.rank)
    assert all(sorted(x) == list(range(1, len(x) + 1)) for x in ranks.values())


def test_approximate_search_compares_as_many_words_in_large_models(spark):
    rng = np.random.default_rng(8)
    compared = {}
    for n in (1000, 8000):
        topics = rng.normal(size=(n // 40, 24))
        mat = topics[rng.integers(0, len(topics), n)] + 0.4 * rng.normal(size=(n, 24))
        v = vectors_df(spark, [(f"w{i:05d}", row) for i, row in enumerate(mat.tolist())])
        cells = {r.word: r for r in NB.word_cells(v, cell_words=32).collect()}
        assert len(cells) == n
        held = {}
        for r in cells.values():
            held[r.home] = held.get(r.home, 0) + 1
            assert r.home == r.cells[0] and len(set(r.cells)) == len(r.cells) <= NB.PROBED_CELLS
        compared[n] = sum(held.get(c, 0) for r in cells.values() for c in r.cells) / len(cells)
    assert compared[8000] < 1.5 * compared[1000]


def test_approximate_search_among_many_copies(spark):
    words, mat = random_vectors(600, 16, 4)
    mat[:200] = mat[0]
    v = vectors_df(spark, list(zip(words, mat.tolist())))
    exact = {(r.keyword, r.rank): r.similarity for r in NB.nearest_words(v, 10).collect()}
    got = {(r.keyword, r.rank): r.similarity for r in NB.approx_nearest_words(v, 10, cell_words=32).collect()}
    right = sum(abs(exact[key] - s) < 1e-9 for key, s in got.items())
    assert {key[0] for key in got} == {w for w, row in zip(words, mat) if row.any()}
    assert right >= 0.7 * len(got)


def test_similar_pairs_equal_brute_force(spark):
    words, mat = random_vectors(250, 8, 3, dup=3)
    v = vectors_df(spark, list(zip(words, mat.tolist())))
    m = mat / np.where(np.linalg.norm(mat, axis=1) > 0, np.linalg.norm(mat, axis=1), 1)[:, None]
    s = m @ m.T
    want = {(words[i], words[j]) for i in range(len(words)) for j in range(i + 1, len(words))
            if s[i, j] >= 0.95}
    for block in (8192, 29):
        got = {(r.word_a, r.word_b) for r in NB.similar_word_pairs(v, 0.95, block_rows=block).collect()}
        assert got == want


def test_component_edges_connect_like_pairs(spark):
    words, mat = random_vectors(300, 8, 5, dup=40)
    v = vectors_df(spark, list(zip(words, mat.tolist())))
    nodes = spark.createDataFrame([(w,) for w in words], "node string")
    pairs = NB.similar_word_pairs(v, 0.95).selectExpr("word_a as a", "word_b as b")
    want = {r.node: (r.component, r.size) for r in G.connected_components(nodes, pairs).collect()}
    for block in (16384, 41):
        edges = NB.similar_word_edges(v, 0.95, block_rows=block)
        assert edges.count() < pairs.count()
        got = {r.node: (r.component, r.size) for r in G.connected_components(nodes, edges).collect()}
        assert got == want


def test_connected_components(spark):
    rng = np.random.default_rng(4)
    nodes = [f"n{i:03d}" for i in range(120)]
    edges = {tuple(sorted((nodes[a], nodes[b]))) for a, b in rng.integers(0, 120, size=(90, 2)) if a != b}
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for n in nodes:
        comps.setdefault(find(n), []).append(n)
    want = {n: (min(c), len(c)) for c in comps.values() for n in c}
    nd = spark.createDataFrame([(n,) for n in nodes], "node string")
    ed = spark.createDataFrame(sorted(edges), "a string, b string")
    got = {r.node: (r.component, r.size) for r in G.connected_components(nd, ed).collect()}
    assert got == want


def test_pruned_search_equals_all_pairs_and_skips_cells(spark):
    rng = np.random.default_rng(9)
    centres = rng.normal(size=(12, 10))
    rows = [(f"w{i:03}", centres[i % 12] + 0.1 * rng.normal(size=10)) for i in range(400)]
    rows += [(f"z{i}", np.zeros(10)) for i in range(15)] + [("same", rows[5][1]), ("minus", -rows[5][1])]
    v = vectors_df(spark, rows)
    for k in (3, 20):
        want = {(r.keyword, r.rank): (r.synonym, round(r.similarity, 9)) for r in NB.nearest_words(v, k).collect()}
        got = NB.pruned_top_k(v.withColumnRenamed("word", "id"), k).collect()
        assert {(r.query, r.rank): (r.candidate, round(r.similarity, 9)) for r in got} == want
    units = np.array([r[1] / np.linalg.norm(r[1]) for r in rows[:400]])
    bounds = NB.cell_bounds(units, units[:12], np.full(12, 0.3))
    near = units @ units[:12].T >= np.cos(0.3)
    # No vector of a cell is closer than its bound, and most cells are out of reach of a close neighbour.
    assert all((units[i] @ units[near[:, c]].T <= bounds[i, c] + 1e-9).all() for i in range(0, 400, 7) for c in range(12))
    assert (bounds < 0.9).mean() > 0.7


def test_vectors_are_sent_to_few_blocks_however_many_there_are():
    assert [NB.block_count(n) for n in (0, 4096, 20_000, 43_000, 262_144)] == [1, 1, 5, 8, 8]
    assert NB.block_count(2**20) == 32


def test_pairs_of_blocks_get_tasks_of_their_own(spark):
    v = vectors_df(spark, [(f"w{i:02}", [1.0, float(i)]) for i in range(60)])
    plan = NB.nearest_words(v, 2, block_rows=5)._jdf.queryExecution().executedPlan().toString()
    tasks = [int(n) for n in re.findall(r"hashpartitioning\(.*qb.*, (\d+)\), REPARTITION_BY_NUM", plan)]
    assert len(tasks) == 2 and min(tasks) >= NB.block_count(60, 5) ** 2 == 64


def test_pruned_search_of_few_or_only_zero_vectors(spark):
    for rows in ([], [("a", [0.0, 0.0]), ("b", [0.0, 0.0])], [("a", [1.0, 0.0])], [("a", [1.0, 0.0]), ("b", [0.0, 0.0])]):
        v = vectors_df(spark, rows)
        got = {(r.query, r.rank, r.candidate, r.similarity) for r in NB.pruned_top_k(v.withColumnRenamed("word", "id"), 3).collect()}
        ids = [i for i, _ in rows]
        assert got == {(a, 1, b, 0.0) for a in ids for b in ids if a != b}


def test_vectors_without_a_cosine_are_named(spark):
    for bad in ([1.0], [float("nan"), 1.0]):
        with pytest.raises(Exception, match="odd one"):
            NB.nearest_words(vectors_df(spark, [("a", [1.0, 0.0]), ("b", [0.0, 1.0]), ("odd one", bad)]), 2).collect()
