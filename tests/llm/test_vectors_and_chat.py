"""Operators on vectors and conversations against brute-force versions."""

from __future__ import annotations

import itertools
import os

import numpy as np
from pyspark.sql import functions as F

from cilex.llm import ann, chat, embedding_dedup


def _vectors(spark, n: int, label: bool = True):
    rng = np.random.default_rng(4)
    x = rng.standard_normal((n, 16))
    x[n // 2:] = x[rng.integers(0, n // 4, n - n // 2)] + 0.12 * rng.standard_normal((n - n // 2, 16))
    x[-5:] = x[0]
    rows = [(i, [float(np.float32(v)) for v in r], i % 2) for i, r in enumerate(x)]
    odd = [(n, None, 1), (n + 1, [0.0] * 16, 1), (n + 2, [float("nan")] * 16, 0), (n + 3, rows[0][1], None),
           (n + 4, [1.0] * 3, 0), (n + 5, [None] * 16, 0)]
    return rows, odd, spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")


def test_linked_vectors_equal_all_pairs(spark):
    rows, odd, table = _vectors(spark, 400)
    x = np.array([r[1] for r in rows])
    x /= np.linalg.norm(x, axis=1)[:, None]
    near = (x @ x.T >= 0.93) & (np.arange(400)[:, None] % 2 == np.arange(400) % 2)
    label = np.arange(400)
    for _ in range(400):
        label = np.array([label[near[i]].min() for i in range(400)])
    got = {r.vec_id: r for r in embedding_dedup.link_vectors(table, block=50).collect()}
    assert len(got) == 406
    assert [got[i].n_links for i in range(400)] == (near.sum(axis=1) - 1).tolist()
    assert [got[i].component_id for i in range(400)] == label.tolist()
    assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i, *_ in odd)


def test_vectors_are_only_copied_to_cells_within_reach():
    rng = np.random.default_rng(5)
    pivots = embedding_dedup._unit(rng.standard_normal((6, 8)))
    x = embedding_dedup._unit(pivots[rng.integers(0, 6, 300)] + 0.05 * rng.standard_normal((300, 8)))
    home, reached = embedding_dedup.cells(x, pivots, 0.3)
    near = np.linalg.norm(x[:, None] - x, axis=2) <= 0.3
    assert all(reached[j, home[i]] for i, j in zip(*np.nonzero(near)))
    assert reached.sum() < 2 * len(x)


def test_neighbours_have_exact_scores_and_good_recall(spark):
    rows, _, table = _vectors(spark, 3000)
    x = np.array([r[1] for r in rows])
    got = ann.nearest_neighbours(table.where("vec_id < 3000"), F.col("vec_id") % 100 == 0).toPandas()
    hits = 0
    for query, found in got.sort_values("rank").groupby("query_id"):
        distance = np.sqrt(((x - x[query]) ** 2).sum(axis=1))
        expected = [i for i in np.lexsort((np.arange(3000), distance)) if i != query][:10]
        assert found["rank"].tolist() == list(range(1, 11))
        assert np.allclose(found["score"], distance[found["vec_id"]], rtol=0, atol=1e-12)
        hits += len(set(expected) & set(found["vec_id"]))
    assert hits >= 0.9 * 300


def test_search_stores_less_than_the_vectors_hold(spark):
    def held():
        root = spark.sparkContext.getCheckpointDir().removeprefix("file:")
        return sum(os.path.getsize(os.path.join(at, name)) for at, _, names in os.walk(root) for name in names)

    x = np.random.default_rng(6).standard_normal((20_000, 32))
    table = spark.createDataFrame([(i, r) for i, r in enumerate(x.tolist())], "vec_id long, embedding array<float>")
    before = held()
    assert ann.nearest_neighbours(table, F.col("vec_id") % 100 == 0).count() == 2000
    assert held() - before < x.size * 4


def test_rows_given_twice_are_one_neighbour(spark):
    _, _, table = _vectors(spark, 300)
    once = ann.nearest_neighbours(table, F.col("vec_id") == 7)
    twice = ann.nearest_neighbours(table.union(table), F.col("vec_id") == 7)
    assert once.count() == twice.count() == 10


def test_few_vectors_are_all_found(spark):
    rows, _, table = _vectors(spark, 6)
    got = ann.nearest_neighbours(table, F.col("vec_id") == 0).collect()
    assert sorted(r.vec_id for r in got) == [1, 2, 3, 4, 5, 9]
    assert ann.nearest_neighbours(table.where("false"), F.col("vec_id") == 0).count() == 0


def test_repairs_are_the_cheapest():
    steps = {r: chat._WAYS[r] for r in "sua?"}
    for n in range(1, 5):
        for roles in map("".join, itertools.product("sua?", repeat=n)):
            costs = [np.inf]
            for states in itertools.product(range(4), repeat=n):
                path = list(zip((0, *states), states))
                if all(p in steps[r] for r, p in zip(roles, path)):
                    end = (0, chat.INSERT)[states[-1] == 1]
                    costs.append(end + sum(steps[r][p][0] for r, p in zip(roles, path)))
            borders = chat.border_states([np.array(chat.part_costs(r)) for r in roles])
            total = sum(steps[r][p][0] for r, p in zip(roles, zip(borders, borders[1:])))
            assert total + (chat.INSERT if borders[-1] == 1 else 0) == min(costs)


def test_conversations_are_legal_and_parts_join_up(spark):
    # Made-up chat turns with missing, repeated and unknown roles.
    rows = [(1, 0, "user", "hi"), (1, 1, "user", "there"), (1, 2, "Assistant", "yes"), (2, 0, "assistant", "oh"),
            (3, 0, None, None), (3, 1, "tool", "x"), (3, None, "user", "late"), (None, 0, "user", "lost"),
            (4, 0, "system", "be kind")] + [(5, i, "user", str(i)) for i in range(7)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    whole = {r.conv_id: r for r in chat.format_conversations(turns).collect()}
    assert whole[1].text == "<|user|>\nhi\nthere<|end|>\n<|assistant|>\nyes<|end|>\n"
    assert set(whole) == {1, 2, 3, 4, 5}
    parts = sorted(chat.format_conversations(turns, part=2).where("conv_id = 5").collect(), key=lambda r: r.part)
    assert [r.parts for r in parts] == [4] * 4
    text = "".join(r.text for r in parts)
    assert text.count("<|end|>") == text.count("<|user|>") + text.count("<|assistant|>")
    assert all(str(i) in text for i in range(7))
    assert chat.format_conversations(turns.where("false")).count() == 0
