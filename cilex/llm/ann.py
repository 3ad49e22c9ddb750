"""Approximate nearest neighbours by multiprobe p-stable hashing.

Each table projects the vectors on a few random directions and cuts every
projection into slots of equal width; the slots of a vector name its bucket.
The projections of two vectors at distance d differ by a normal variable whose
deviation grows with d (and, where d is not small against the spread of the
data, by a pull towards its middle).  This gives the chance that a neighbour at
that distance lies in any one bucket.  A query visits the likeliest buckets,
whose chances add up to the wanted share, in every table, and the candidates of
all tables are ranked by their exact distance.

Buckets are not listed: a query carries, for each table, the least chance of a
bucket that it visits.  Vectors are dealt to blocks once, each block hashes its
own, and every query goes to all blocks.  What is shuffled is therefore the
vectors, once for every ``QUERIES`` queries, and a copy of the queries for each block.

The distance d is that of the k-th neighbour within a sample of ``SAMPLE``
vectors; in the full table neighbours are nearer, so the share is met.  Every
vector is indexed.  Queries that find fewer than k neighbours are searched
again among all vectors.

Defined results for odd input: vectors that are null, zero or hold null or
non-finite components, and rows without an id, take no part; vectors of another
length than most are no neighbours of the rest; ties go to the smaller id; a
query's own row is never among its neighbours.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cilex.llm.vectors import is_usable, matrix
from cilex.session import checkpoint_dir

TABLES = 4
SHARE = 0.6
"""Chance, in each table, that a neighbour lies in a visited bucket."""

SAMPLE = 2000
BLOCK = 262_144
"""Vectors that one task compares at most with the queries sent to it."""

QUERIES = 262_144
"""Queries that one task holds at most."""

_LEAST_BLOCK = 4096
_SLOTS = 4
_DRAWS = 512
_ROWS_AT_ONCE, _QUERIES_AT_ONCE = 8192, 256


class Hashes:
    """The random projections of all tables."""

    def __init__(self, sample: np.ndarray, n: int, k: int, tables: int = TABLES, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        self.count = max(8, round(math.log2(max(n, 2)) / 2))
        self.directions = rng.standard_normal((tables, sample.shape[1], self.count))
        projected = sample @ self.directions.swapaxes(0, 1).reshape(sample.shape[1], -1)
        self.center = np.median(projected, axis=0).reshape(tables, self.count)
        self.width = np.maximum(projected.std(axis=0).reshape(tables, self.count) * 4 / _SLOTS, 1e-12)
        self.shift = rng.uniform(-0.25, 0.25, (tables, self.count))
        self.draws = rng.uniform(size=(_DRAWS, self.count))
        squares = (sample ** 2).sum(axis=1)
        apart = np.sqrt(np.maximum(squares[:, None] + squares - 2 * sample @ sample.T, 0))
        np.fill_diagonal(apart, np.inf)
        nearest = np.sort(apart, axis=1)[:, min(k, len(sample) - 1) - 1] if len(sample) > 1 else np.ones(1)
        # How closely a neighbour's projection follows that of the query; its
        # deviation is then the sample's times the square root of 1 - pull ** 2.
        self.pull = float(np.clip(1 - np.median(nearest) ** 2 / max(2 * sample.var(axis=0).sum(), 1e-12), 0, 1))

    def _places(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """Projections in units of slots; the slots are 0 to _SLOTS - 1 and open at both ends."""
        return ((vectors @ self.directions[table] - self.center[table]) / self.width[table]
                + self.shift[table] + _SLOTS / 2)

    def buckets(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """The bucket of each vector: a 1 for its slot in each direction, 0 for the other slots."""
        slots = np.clip(np.floor(self._places(vectors, table)), 0, _SLOTS - 1)
        return (slots[:, :, None] == np.arange(_SLOTS)).reshape(len(vectors), -1).astype(np.float32)

    def chances(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """For each vector, direction and slot: the chance that a neighbour lies in that slot."""
        middle = self.shift[table] + _SLOTS / 2
        expected = middle + self.pull * (self._places(vectors, table) - middle)
        edges = (np.arange(1, _SLOTS) - expected[:, :, None]) / max(math.sqrt(1 - self.pull ** 2), 1e-6)
        below = np.pad(_normal_cdf(edges), ((0, 0), (0, 0), (1, 1)), constant_values=((0, 0), (0, 0), (0, 1)))
        return np.diff(below, axis=2)

    def least(self, vectors: np.ndarray, table: int, share: float = SHARE) -> np.ndarray:
        """The logarithm of the least chance of a bucket that each vector visits.

        Neighbours are drawn at random by their chances; the wanted share of them
        lies in buckets at least that likely.
        """
        chance = self.chances(vectors, table)
        logs, total = _log(chance), np.zeros((len(vectors), _DRAWS))
        ends = np.cumsum(chance, axis=2)[:, :, :-1]
        for i in range(self.count):
            slot = (self.draws[:, i, None] > ends[:, i, None, :]).sum(axis=2)
            total += np.take_along_axis(logs[:, i], slot, axis=1)
        return np.quantile(total, 1 - share, axis=1, method="lower")


def _log(chance: np.ndarray) -> np.ndarray:
    return np.log(np.maximum(chance, 1e-30))


def _normal_cdf(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.vectorize(math.erf, otypes=[float])(x / math.sqrt(2)))


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances of the rows of ``a`` and ``b``, pair by pair."""
    return np.sqrt(((a - b) ** 2).sum(axis=1))


def _nearest(queries: pd.DataFrame, rows: pd.DataFrame, k: int, hashes: Hashes | None) -> pd.DataFrame:
    """The k nearest of ``rows`` for each query: of those in visited buckets, or of all without ``hashes``."""
    asked, vectors = matrix(queries["embedding"]), matrix(rows["embedding"])
    names, ids = queries["query_id"].to_numpy(), rows["vec_id"].to_numpy()
    squares = (vectors ** 2).sum(axis=1)
    # Rounding of the products below; what may be near enough is measured exactly.
    slack = 1e-14 * (vectors.shape[1] + 4)
    out = []
    for start in range(0, len(asked), _QUERIES_AT_ONCE):
        chunk, own = asked[start:start + _QUERIES_AT_ONCE], names[start:start + _QUERIES_AT_ONCE]
        norms = (chunk ** 2).sum(axis=1)
        tables = range(TABLES if hashes else 0)
        logs = [_log(hashes.chances(chunk, t)).reshape(len(chunk), -1).astype(np.float32) for t in tables]
        least = np.array(queries["least"].iloc[start:start + _QUERIES_AT_ONCE].tolist()) if hashes else None
        best = pd.DataFrame({"query": np.empty(0, int), "score": np.empty(0), "vec_id": np.empty(0, ids.dtype)})
        bound = np.full(len(chunk), np.inf)
        for first in range(0, len(vectors), _ROWS_AT_ONCE):
            part = slice(first, first + _ROWS_AT_ONCE)
            size = norms[:, None] + squares[part]
            low = (1 - slack) * size - 2 * chunk @ vectors[part].T
            low[own[:, None] == ids[part]] = np.inf
            if hashes:
                visited = np.zeros(low.shape, dtype=bool)
                for t in tables:
                    visited |= logs[t] @ hashes.buckets(vectors[part], t).T >= least[:, t, None] - 1e-3
                low[~visited] = np.inf
            if low.shape[1] > k and np.isinf(bound).any():
                few = np.argpartition(low, k - 1, axis=1)[:, :k]
                high = np.take_along_axis(low, few, axis=1) + 2 * slack * np.take_along_axis(size, few, axis=1)
                bound = np.minimum(bound, high.max(axis=1))
            query, row = np.nonzero((low <= bound[:, None]) & np.isfinite(low))
            if not len(query):
                continue
            score = np.concatenate([_distances(vectors[first + row[i:i + 65536]], chunk[query[i:i + 65536]])
                                    for i in range(0, len(row), 65536)])
            found = pd.DataFrame({"query": query, "score": score, "vec_id": ids[first + row]})
            best = pd.concat([best, found]).drop_duplicates().sort_values(["query", "score", "vec_id"])
            best = best[best.groupby("query").cumcount() < k]
            full = best[best.groupby("query").cumcount() == k - 1]
            bound[full["query"]] = full["score"] ** 2 * (1 + 1e-14 * vectors.shape[1])
        out.append(best.assign(query_id=own[best["query"]]))
    return pd.concat(out)[["query_id", "vec_id", "score"]]


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, share: float = SHARE) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` (``vec_id, embedding``) for each row where ``is_query`` holds.

    Returns ``query_id, rank`` (from 1)``, vec_id, score``, the Euclidean distance.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    usable = vectors.select(F.col("vec_id").cast("long"), "embedding", F.coalesce(is_query, F.lit(False)).alias("asks")
                            ).where(is_usable("embedding") & F.col("vec_id").isNotNull())
    queries = usable.where("asks").select(F.col("vec_id").alias("query_id"), "embedding").distinct()
    n = usable.count()
    if n == 0:
        return queries.select("query_id", F.lit(1).alias("rank"), F.col("query_id").alias("vec_id"),
                              F.lit(0.0).alias("score")).where("false")
    sample = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("embedding").toPandas()["embedding"]
    size = int(sample.map(len).mode()[0])
    # Copies would make neighbours look nearer than they are to most vectors.
    hashes = Hashes(np.unique(matrix(sample[sample.map(len) == size]), axis=0), n, k)

    def probe(batches):
        for rows in batches:
            rows = rows[rows["embedding"].map(len) == size]
            for start in range(0, len(rows), _QUERIES_AT_ONCE):
                some = rows.iloc[start:start + _QUERIES_AT_ONCE]
                x = matrix(some["embedding"])
                yield some.assign(least=list(np.stack([hashes.least(x, t, share) for t in range(TABLES)], axis=1)))

    # Blocks enough for all tasks, but no smaller than worth a copy of the queries.
    blocks = max(-(-n // BLOCK), min(3 * spark.sparkContext.defaultParallelism, -(-n // _LEAST_BLOCK)))
    schema = "query_id long, vec_id long, score double"

    def search(asked: DataFrame, among: Hashes | None) -> DataFrame:
        groups = -(-asked.count() // QUERIES)
        rows = usable.select("vec_id", "embedding", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"),
                             F.explode(F.sequence(F.lit(1), F.lit(max(groups, 1)))).alias("group"))
        spread = asked.select("*", (F.pmod(F.xxhash64("query_id"), F.lit(max(groups, 1))) + 1).cast("int").alias("group"),
                              F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))

        def compare(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
            if b["vec_id"].duplicated().any():
                # A row given twice is one neighbour; adding 0 makes -0 equal to it.
                b = b[~b.assign(embedding=b["embedding"].map(lambda v: (v + 0.0).tobytes())).duplicated()]
            found = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
            lengths = b["embedding"].map(len)
            for length, some in a.groupby(a["embedding"].map(len)):
                if (lengths == length).any():
                    found.append(_nearest(some, b[lengths == length], k, among))
            return pd.concat(found[1:] or found)

        return spread.groupBy("block", "group").cogroup(rows.groupBy("block", "group")).applyInPandas(compare, schema)

    best = Window.partitionBy("query_id").orderBy("score", "vec_id")

    def ranked(found: DataFrame) -> DataFrame:
        return found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    asked = (queries.repartition(tasks, "query_id")
             .mapInPandas(probe, "query_id long, embedding array<float>, least array<double>").checkpoint())
    top = ranked(search(asked, hashes)).checkpoint()
    short = queries.join(top.where(F.col("rank") == min(k, max(n - 1, 1))), "query_id", "left_anti").checkpoint()
    if not short.isEmpty():
        top = top.join(short, "query_id", "left_anti").union(ranked(search(short, None)).select(top.columns))
    return top.select("query_id", "rank", "vec_id", "score")
