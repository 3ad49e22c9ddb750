"""Near-duplicate vectors by an exact metric range join.

Vectors of one label are linked when their cosine reaches a threshold, which
for unit vectors is a bound ``radius`` on their distance.  A sample of vectors
serves as pivots, and each vector lives in the cell of its nearest pivot.  By
the triangle inequality a vector can only have links into the cell of pivot p
if it is at most ``2 * radius`` farther from p than from its own pivot; as
distances are Euclidean, it must also lie within ``radius`` of the plane halfway
between the two.  It is copied to the cells that pass both tests.  Every vector
then finds all its links in its own cell, so cells are joined independently, in
blocks of bounded size.

Exact copies are joined as one vector that carries their number.  Links are
counted, and only as many are returned as it takes to connect the groups.

Defined results for odd input: vectors that are null, zero or hold null or
non-finite components, and rows without a label or an id, link with nothing;
vectors of different lengths never link; repeated rows are copies of each other.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cilex.llm.vectors import is_usable, matrix
from cilex.operators.graph import connected_components
from cilex.session import checkpoint_dir

MIN_COSINE = 0.93
BLOCK = 4096
"""Vectors on either side of one block of the join."""

MIN_PIVOTS, MAX_PIVOTS = 8, 256


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def cells(units: np.ndarray, pivots: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's own cell, and a mask of the cells where others may find it."""
    distance = np.sqrt(np.maximum(2 - 2 * units @ pivots.T, 0))
    home = distance.argmin(axis=1)
    own = distance[np.arange(len(units)), home][:, None]
    apart = np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 0))[home]
    to_plane = (distance ** 2 - own ** 2) / (2 * np.maximum(apart, 1e-9))
    slack = 1e-6
    reached = (distance - own <= 2 * radius + slack) & (to_plane <= radius + slack)
    reached[np.arange(len(units)), home] = True
    return home, reached


def _connect(a: np.ndarray, b: np.ndarray, near: np.ndarray) -> list[tuple[int, int]]:
    """Enough of the links ``a[i], b[j]`` in ``near`` to connect what all of them connect."""
    ids, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    label, links = np.arange(len(ids)), []
    left, right = place[:len(a)], place[len(a):]
    for i in np.flatnonzero(near.any(axis=1)):
        others = right[near[i]]
        groups, first = np.unique(label[others], return_index=True)
        for group, j in zip(groups, first):
            mine = label[left[i]]
            if group != mine:
                links.append((int(ids[left[i]]), int(ids[others[j]])))
                label[label == group] = mine
    return links


def link_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, block: int = BLOCK) -> DataFrame:
    """Links within ``vectors`` (``vec_id, embedding, label``), one row per vector.

    Returns ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest id reachable by links) and ``kept``, true for
    the vector that stands for its group.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    radius = math.sqrt(2 - 2 * min_cosine)
    vectors = vectors.select(F.col("vec_id").cast("long"), "embedding", "label")
    usable = vectors.where(is_usable("embedding") & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    kinds = (usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
             .withColumn("size", F.size("embedding")).checkpoint())
    n = kinds.count()
    sample = (kinds.orderBy(F.xxhash64("id")).limit(min(MAX_PIVOTS, max(MIN_PIVOTS, math.isqrt(n) // 50)))
              .select("size", "embedding").toPandas())
    pivots = {size: _unit(matrix(rows["embedding"])) for size, rows in sample.groupby("size")}

    def place(batches):
        for rows in batches:
            for size, part in rows.groupby("size"):
                if size in pivots:
                    home, reached = cells(_unit(matrix(part["embedding"])), pivots[size], radius)
                else:
                    home, reached = np.zeros(len(part), int), np.ones((len(part), 1), bool)
                yield part.assign(home=home, reached=[np.flatnonzero(r) for r in reached])[
                    ["label", "size", "id", "copies", "embedding", "home", "reached"]]

    label_type = dict(kinds.dtypes)["label"]
    placed = kinds.mapInPandas(place, f"label {label_type}, size int, id long, copies long, embedding array<float>, "
                                      "home int, reached array<int>").checkpoint()
    key = ["label", "size", "cell"]
    found_in = placed.withColumn("cell", F.explode("reached"))
    blocks = found_in.groupBy(key).agg(
        F.ceil(F.sum((F.col("home") == F.col("cell")).cast("int")) / block).cast("int").alias("rows"),
        F.ceil(F.count("*") / block).cast("int").alias("columns")).where("rows > 0").checkpoint()
    sides = found_in.join(blocks, key)
    spread = F.xxhash64("id")
    column = ["id", "copies", "embedding"]
    left = sides.where("home = cell").select(
        *key, F.pmod(spread, "rows").cast("int").alias("row"), F.explode(F.sequence(F.lit(0), F.col("columns") - 1)).alias("column"),
        *column)
    right = sides.select(
        *key, F.explode(F.sequence(F.lit(0), F.col("rows") - 1)).alias("row"),
        F.pmod(spread, "columns").cast("int").alias("column"), *column)

    def join(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        if a.empty or b.empty:
            return pd.DataFrame({"a": [], "b": [], "links": []})
        near = _unit(matrix(a["embedding"])) @ _unit(matrix(b["embedding"])).T >= min_cosine
        ids, others = a["id"].to_numpy(), b["id"].to_numpy()
        near &= ids[:, None] != others
        count = near @ b["copies"].to_numpy()
        linked = count > 0
        edges = np.array(_connect(ids, others, near), dtype=np.int64).reshape(-1, 2)
        return pd.DataFrame({"a": np.r_[ids[linked], edges[:, 0]], "b": np.r_[ids[linked], edges[:, 1]],
                             "links": np.r_[count[linked], np.zeros(len(edges), np.int64)]})

    block_key = [*key, "row", "column"]
    right = right.toDF(*right.columns)  # columns of its own, apart from those of the left side
    found = (left.groupBy(block_key).cogroup(right.groupBy(block_key))
             .applyInPandas(join, "a long, b long, links long").checkpoint())
    links = found.where("a <> b").select("a", "b")
    labels = connected_components(links.select(F.explode(F.array("a", "b")).alias("node")), links)
    counts = found.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    groups = (kinds.join(counts, "id", "left").join(labels.select(F.col("node").alias("id"), "component"), "id", "left")
              .select("label", "embedding", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                      F.coalesce("component", "id").alias("component_id")))
    linked = usable.join(groups, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = vectors.where(~(is_usable("embedding") & F.col("label").isNotNull() & F.col("vec_id").isNotNull())).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
