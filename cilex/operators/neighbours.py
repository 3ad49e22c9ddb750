"""Cosine nearest neighbours over word (or artifact) vectors.

Exact all-pairs search is blocked on both sides: the query and candidate
sets are hashed into a few blocks that grow with the set up to a fixed size, each
(query block, candidate block) pair is cogrouped into one Arrow-batched task,
and the task multiplies the two normalised blocks with NumPy and keeps only
each query's best ``k``.  A final window per query merges the per-block
winners.  No task ever holds more than two blocks, no pair of rows is
materialised, and nothing passes through the driver except the block counts.

The same kernel serves the approximate search: vectors are first routed to
k-means cells of limited size, and only cells that a query searches are paired.

Scores are cosines in double precision; a zero vector scores 0 with every
vector; ties order by id ascending in code-point order; a query never lists
itself (matched by id, not by score).
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cilex.session import stored

DEFAULT_BLOCK_ROWS = 4096
# Every vector is sent once to each block of the other side.  So larger sets get larger
# blocks, not more than FEW_BLOCKS, until a block has as many vectors as a task should hold.
FEW_BLOCKS = 8
MAX_BLOCK_ROWS = 32768
# Scores that a task holds at a time (16 MiB of doubles), and query rows per matrix product at most.
SCORES_AT_ONCE = 2**21
QUERY_CHUNK = 512
# Tasks for each pair of blocks: pairs are dealt by hash, and with spare tasks few of them meet in one.
TASKS_PER_PAIR = 2

_TOPK_SCHEMA = T.StructType([
    T.StructField("query", T.StringType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("candidate", T.StringType()),
    T.StructField("similarity", T.DoubleType()),
])

_PAIR_SCHEMA = T.StructType([
    T.StructField("word_a", T.StringType()),
    T.StructField("word_b", T.StringType()),
    T.StructField("similarity", T.DoubleType()),
])


def block_count(rows: int, block_rows: int = DEFAULT_BLOCK_ROWS) -> int:
    """Blocks for a set of ``rows`` vectors, each of ``block_rows`` or, in large sets, more."""
    size = max(block_rows, min(MAX_BLOCK_ROWS, math.ceil(rows / FEW_BLOCKS)))
    return max(1, math.ceil(rows / size))


def _chunk(candidates: int) -> int:
    """Query rows to score at a time against so many candidates."""
    return max(1, min(QUERY_CHUNK, SCORES_AT_ONCE // max(candidates, 1)))


def _unit_rows(vectors, ids=None) -> np.ndarray:
    """Stack vectors into a float64 matrix with unit rows (zero rows stay zero).

    With ``ids``, a vector that has no cosine with the others is an error that names it.
    """
    rows = [np.asarray(v, dtype=np.float64) for v in vectors]
    if ids is not None:
        for i, row in zip(ids, rows):
            if row.shape != rows[0].shape or not np.isfinite(row).all():
                raise ValueError(f"the vector of {i!r} has another length or a component that is not a number")
    m = np.stack(rows)
    norms = np.linalg.norm(m, axis=1)
    safe = np.where(norms > 0, norms, 1.0)
    m = m / safe[:, None]
    m[norms == 0] = 0.0
    return m


def _top_k_block(q_ids, q_mat, c_ids, c_mat, k, exclude_self):
    """Best ``k`` candidates of every query row, ties by candidate id."""
    order = np.argsort(c_ids, kind="stable")
    c_ids = c_ids[order]
    c_mat = c_mat[order]
    position = {w: i for i, w in enumerate(c_ids)}
    m = len(c_ids)
    out_q, out_r, out_c, out_s = [], [], [], []
    step = _chunk(m)
    for start in range(0, len(q_ids), step):
        ids = q_ids[start:start + step]
        scores = q_mat[start:start + step] @ c_mat.T
        if exclude_self:
            for r, w in enumerate(ids):
                j = position.get(w)
                if j is not None:
                    scores[r, j] = -np.inf
        kk = min(k, m)
        part = np.argpartition(-scores, kk - 1, axis=1)[:, :kk]
        vals = np.take_along_axis(scores, part, axis=1)
        kth = vals.min(axis=1)
        ties_outside = (scores >= kth[:, None]).sum(axis=1) > kk
        srt = np.lexsort((part, -vals), axis=1)
        part = np.take_along_axis(part, srt, axis=1)
        vals = np.take_along_axis(vals, srt, axis=1)
        for r, w in enumerate(ids):
            if ties_outside[r]:
                # Equal scores straddle the k-th place: resolve by id exactly.
                row = scores[r]
                cand = np.nonzero(row >= kth[r])[0]
                cand = cand[np.lexsort((cand, -row[cand]))][:kk]
                sel, sv = cand, row[cand]
            else:
                sel, sv = part[r], vals[r]
            keep = np.isfinite(sv)
            sel, sv = sel[keep], sv[keep]
            n = len(sel)
            out_q.extend([w] * n)
            out_r.extend(range(1, n + 1))
            out_c.extend(c_ids[sel].tolist())
            out_s.extend(sv.tolist())
    return pd.DataFrame({"query": pd.Series(out_q, dtype=object),
                         "rank": pd.Series(out_r, dtype="int32"),
                         "candidate": pd.Series(out_c, dtype=object),
                         "similarity": pd.Series(out_s, dtype="float64")})


def _fresh(df: DataFrame) -> DataFrame:
    """Re-alias every column so two sides sharing lineage can be cogrouped."""
    return df.select(*[F.col(c).alias(c) for c in df.columns])


def _empty(schema: T.StructType) -> pd.DataFrame:
    return pd.DataFrame({f.name: pd.Series([], dtype=object) for f in schema.fields})


def _block_plan(q: DataFrame, c: DataFrame, block_rows: int):
    """Assign block ids: per routing key ``part``, hash both sides into blocks
    (see :func:`block_count`) and replicate each row to every block of the
    other side.  The per-part size table is one row per routing key, a
    bound fixed by the caller (1 for exact search, the list count otherwise)."""
    qs = q.groupBy("part").agg(F.count(F.lit(1)).alias("nq"))
    cs = c.groupBy("part").agg(F.count(F.lit(1)).alias("nc"))

    def blocks(rows: str) -> F.Column:
        size = F.greatest(F.lit(block_rows), F.least(F.lit(MAX_BLOCK_ROWS), F.ceil(F.col(rows) / FEW_BLOCKS)))
        return F.greatest(F.lit(1), F.ceil(F.col(rows) / size)).cast("int")

    sizes = qs.join(cs, "part").select("part", blocks("nq").alias("qn"), blocks("nc").alias("cn"))
    sizes = F.broadcast(sizes)
    qq = q.join(sizes, "part").select(
        "part", "id", "vector",
        F.pmod(F.xxhash64("id"), F.col("qn")).cast("int").alias("qb"),
        F.explode(F.sequence(F.lit(0), F.col("cn") - 1)).alias("cb"))
    cc = c.join(sizes, "part").select(
        "part", "id", "vector",
        F.pmod(F.xxhash64("id"), F.col("cn")).cast("int").alias("cb"),
        F.explode(F.sequence(F.lit(0), F.col("qn") - 1)).alias("qb"))
    return qq, _fresh(cc)


def _dealt(blocks: DataFrame, tasks: int | None) -> DataFrame:
    """``blocks`` with its block pairs dealt to so many tasks, or left to the session's settings."""
    return blocks.repartition(tasks, "part", "qb", "cb") if tasks else blocks


def blocked_top_k(queries: DataFrame, candidates: DataFrame, k: int,
                  block_rows: int = DEFAULT_BLOCK_ROWS, exclude_self: bool = True,
                  tasks: int | None = None) -> DataFrame:
    """Top-``k`` candidates per query by cosine: ``query, rank, candidate, similarity``.

    Both inputs have ``part`` (routing key: only equal parts are compared),
    ``id`` and ``vector`` (array of float or double).  A query may appear in
    several parts; a candidate should appear in one part so it is not scored
    twice.  ``tasks`` is the number of tasks that compare blocks.
    """
    qq, cc = _block_plan(queries, candidates, block_rows)

    def kernel(qdf: pd.DataFrame, cdf: pd.DataFrame) -> pd.DataFrame:
        if qdf.empty or cdf.empty:
            return _empty(_TOPK_SCHEMA)
        q_ids = qdf["id"].to_numpy(dtype=object)
        c_ids = cdf["id"].to_numpy(dtype=object)
        mat = _unit_rows([*qdf["vector"], *cdf["vector"]], [*q_ids, *c_ids])
        return _top_k_block(q_ids, mat[:len(q_ids)], c_ids, mat[len(q_ids):], k, exclude_self)

    scored = (_dealt(qq, tasks).groupBy("part", "qb", "cb")
              .cogroup(_dealt(cc, tasks).groupBy("part", "qb", "cb"))
              .applyInPandas(kernel, _TOPK_SCHEMA))
    # A query scored against several blocks or parts keeps its overall best k
    # (at most k rows per block pair reach this window).
    return rank_neighbours(scored, k, key="query", other="candidate")


# Cells of the pruned search, at most, and how many of them each vector searches first.
MAX_CELLS = 512
FIRST_CELLS = 2
# Groups of neighbouring cells: a vector that must search on is sent once to a group, not to each cell.
CELL_GROUPS = 16


def cell_bounds(units: np.ndarray, centres: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """The highest cosine that each vector can have with any vector of each cell.

    A cell holds vectors at an angle of at most ``radius`` to its centre.  Angles
    obey the triangle inequality, so none is closer than the rest of the way.
    """
    angle = np.arccos(np.clip(units @ centres.T, -1, 1))
    return np.cos(np.clip(angle - radius, 0, np.pi))


def pruned_top_k(vectors: DataFrame, k: int, cells: int | None = None,
                 block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Exact top-``k`` among ``vectors`` (``id, vector``), skipping cells that hold nothing near.

    Every vector lies in the cell of its nearest pivot and searches the cells
    closest to it first.  Its ``k``-th best cosine then rules out all cells whose
    upper bound is lower; only groups of cells with any other are searched.  Returns what
    :func:`blocked_top_k` returns.  Zero vectors have cosine 0 with all others.
    """
    vectors = stored(vectors.select("id", "vector"), "vectors")
    is_zero = F.forall("vector", lambda x: x == 0)
    usable = vectors.where(~is_zero)
    n = vectors.count()
    wanted = cells or min(MAX_CELLS, max(1, math.isqrt(n)))
    pivots = usable.orderBy(F.xxhash64("id"), "id").limit(wanted).collect()
    zeros = vectors.where(is_zero)
    # A zero vector's neighbours are the first ids of all, as every cosine is 0.
    first = [r.id for r in vectors.select("id").orderBy("id").limit(k + 1).collect()]
    of_zeros = rank_neighbours(
        zeros.select(F.col("id").alias("query"), F.explode(F.lit(first).cast("array<string>")).alias("candidate"),
                     F.lit(0.0).alias("similarity")).where("query <> candidate"), k, key="query", other="candidate"
    ).select("query", "rank", "candidate", "similarity")
    if not pivots:
        return of_zeros
    centres = _unit_rows([p.vector for p in pivots], [p.id for p in pivots])

    def place(batches):
        for pdf in batches:
            if len(pdf):
                near = _unit_rows([*pdf["vector"], pivots[0].vector], [*pdf["id"], pivots[0].id])[:-1] @ centres.T
                yield pd.DataFrame({"id": pdf["id"], "vector": pdf["vector"], "cell": near.argmax(axis=1).astype("int32"),
                                    "angle": np.arccos(np.clip(near.max(axis=1), -1, 1))})

    kind = vectors.schema["vector"].dataType.simpleString()
    placed = stored(usable.mapInPandas(place, f"id string, vector {kind}, cell int, angle double"), "placed-vectors")
    radius = np.full(len(centres), -np.inf)
    for r in placed.groupBy("cell").agg(F.max("angle").alias("angle")).collect():
        # A little wider, so rounding never hides a vector at the very edge.
        radius[r.cell] = r.angle + 1e-7

    group = (centres @ centres[:CELL_GROUPS].T).argmax(axis=1).astype("int32")
    group_of = F.lit(group.tolist())[F.col("cell")]

    def choose(pdf: pd.DataFrame, searched_first: bool) -> list[np.ndarray]:
        units = _unit_rows(pdf["vector"])
        if searched_first:
            return list(np.argsort(-(units @ centres.T), axis=1, kind="stable")[:, :FIRST_CELLS])
        bound = cell_bounds(units, centres, radius)
        return [np.unique(group[b >= s - 1e-9]) for b, s in zip(bound, pdf["least"])]

    def route(searched_first: bool):
        def run(batches):
            for pdf in batches:
                if len(pdf):
                    yield pd.DataFrame({"id": pdf["id"], "vector": pdf["vector"], "parts": choose(pdf, searched_first)})
        return run

    def search(queries: DataFrame, searched_first: bool) -> DataFrame:
        asked = queries.mapInPandas(route(searched_first), f"id string, vector {kind}, parts array<int>")
        return blocked_top_k(asked.select(F.explode("parts").alias("part"), "id", "vector"),
                             placed.select((F.col("cell") if searched_first else group_of).alias("part"), "id", "vector"),
                             k, block_rows)

    least = stored(search(placed, True).where(F.col("rank") == k).select(
        F.col("query").alias("id"), F.col("similarity").alias("least")), "least-cosines")
    open_queries = placed.join(least, "id", "left").fillna(-2.0, ["least"])
    columns = ["query", "candidate", "similarity"]
    # Zero vectors matter to queries with a k-th cosine of 0 or less; k of them are enough.
    some_zeros = [r.id for r in zeros.select("id").orderBy("id").limit(k).collect()]
    beside = open_queries.where("least <= 0").select(
        F.col("id").alias("query"), F.explode(F.lit(some_zeros).cast("array<string>")).alias("candidate"),
        F.lit(0.0).alias("similarity"))
    every = search(open_queries, False).select(columns).union(beside)
    return rank_neighbours(every, k, key="query", other="candidate").select(
        "query", "rank", "candidate", "similarity").union(of_zeros)


def rank_neighbours(scores: DataFrame, k: int = 10, key: str = "keyword",
                    other: str = "synonym") -> DataFrame:
    """Number each key's candidates from 1, best first (ties by candidate), keep ``k``.

    The window is partitioned by the key, so each partition holds one key's
    candidates only.
    """
    w = Window.partitionBy(key).orderBy(F.desc("similarity"), F.asc(other))
    return (scores.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k))


def nearest_words(vectors: DataFrame, k: int = 10, queries: DataFrame | None = None,
                  block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Exact top-``k`` neighbours among ``vectors`` (``word, vector``).

    ``queries`` (``word`` column) restricts the keywords searched; by default
    every word is a keyword.  Returns ``keyword, rank, synonym, similarity``.
    """
    cand = vectors.select(F.lit(0).alias("part"), F.col("word").alias("id"), "vector")
    if queries is None:
        q = cand
    else:
        q = (vectors.join(queries.select("word").distinct(), "word", "left_semi")
             .select(F.lit(0).alias("part"), F.col("word").alias("id"), "vector"))
    # Pairs of blocks grow with the square of the model, so the tasks do too: each reads few pairs.
    pairs = block_count(vectors.count(), block_rows) ** 2
    return _as_neighbours(blocked_top_k(q, cand, k, block_rows, tasks=TASKS_PER_PAIR * pairs if pairs > 1 else None))


def _as_neighbours(top: DataFrame) -> DataFrame:
    return top.select(F.col("query").alias("keyword"), "rank",
                      F.col("candidate").alias("synonym"), "similarity")


def word_synonyms(vectors: DataFrame, word: str, k: int = 10) -> DataFrame:
    """The ``k`` words most similar to one ``word``; no rows when it is unknown.

    The word is matched exactly (case and white space included).  Its one vector
    becomes a constant, so the model is scanned without a shuffle and each task
    keeps its best ``k``.  Ranks and ties are those of :func:`nearest_words`;
    vectors that give no cosine (a NaN, another length) are left out.
    """
    row = vectors.where(F.col("word") == word).select("vector").first()
    unit = F.lit([float(x) for x in _unit_rows([row.vector])[0]]) if row else F.lit(None).cast("array<double>")

    def dot(a, b):
        return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y), F.lit(0.0), lambda s, x: s + x)

    norm = F.sqrt(dot("vector", "vector"))
    score = F.when(norm == 0, F.lit(0.0)).otherwise(dot("vector", unit) / norm)
    best = (vectors.where(F.col("word") != word).select(score.alias("similarity"), F.col("word").alias("synonym"))
            .where(F.col("similarity").isNotNull() & ~F.isnan("similarity"))
            .orderBy(F.desc("similarity"), "synonym").limit(k if row else 0))
    ordered = F.sort_array(F.collect_list(F.struct((-F.col("similarity")).alias("distance"), "synonym")))
    return (best.agg(ordered.alias("best")).select(F.posexplode("best").alias("position", "b"))
            .select(F.lit(word).alias("keyword"), (F.col("position") + 1).alias("rank"),
                    "b.synonym", (-F.col("b.distance")).alias("similarity")))


def similar_word_pairs(vectors: DataFrame, threshold: float = 0.9,
                       block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Every unordered pair of distinct words with cosine at least ``threshold``.

    Blocks are paired only once (query block <= candidate block), and within
    a block only pairs with ``word_a < word_b`` are scored into the output.
    """
    v = vectors.select(F.col("word").alias("id"), "vector")
    n = v.count()
    nb = block_count(n, block_rows)
    blk = F.pmod(F.xxhash64("id"), F.lit(nb)).cast("int")
    q = v.select("id", "vector", blk.alias("qb")).withColumn(
        "cb", F.explode(F.sequence(F.col("qb"), F.lit(nb - 1))))
    c = _fresh(v.select("id", "vector", blk.alias("cb")).withColumn(
        "qb", F.explode(F.sequence(F.lit(0), F.col("cb")))))

    def kernel(qdf: pd.DataFrame, cdf: pd.DataFrame) -> pd.DataFrame:
        if qdf.empty or cdf.empty:
            return _empty(_PAIR_SCHEMA)
        same = int(qdf["qb"].iloc[0]) == int(cdf["cb"].iloc[0])
        q_ids = qdf["id"].to_numpy(dtype=object)
        c_ids = cdf["id"].to_numpy(dtype=object)
        qm, cm = _unit_rows(qdf["vector"]), _unit_rows(cdf["vector"])
        found = []
        step = _chunk(len(cm))
        for start in range(0, len(q_ids), step):
            s = qm[start:start + step] @ cm.T
            ri, ci = np.nonzero(s >= threshold)
            a, b = q_ids[start + ri], c_ids[ci]
            ordered = (a < b).astype(bool)
            keep = ordered if same else np.ones(len(a), dtype=bool)
            found.append(pd.DataFrame({"word_a": np.where(ordered, a, b)[keep], "word_b": np.where(ordered, b, a)[keep],
                                       "similarity": s[ri, ci][keep]}))
        return pd.concat(found)

    return (q.groupBy("qb", "cb").cogroup(c.groupBy("qb", "cb"))
            .applyInPandas(kernel, _PAIR_SCHEMA))


_EDGE_SCHEMA = T.StructType([
    T.StructField("a", T.StringType()),
    T.StructField("b", T.StringType()),
])


def _local_components(mat: np.ndarray, threshold: float) -> np.ndarray:
    """Component label of each row of ``mat`` (unit vectors) in the graph
    joining rows with cosine at least ``threshold``.

    A first chunked pass finds rows with any neighbour; the others are their
    own component.  Breadth-first search then expands whole frontiers with
    one matrix product per chunk, so work stays that of one all-pairs product.
    """
    n = mat.shape[0]
    label = np.full(n, -1, dtype=np.int64)
    linked = np.zeros(n, dtype=bool)
    step = _chunk(n)
    for s in range(0, n, step):
        block = mat[s:s + step] @ mat.T
        rows = np.arange(block.shape[0])
        block[rows, s + rows] = -np.inf
        linked[s:s + step] = (block >= threshold).any(axis=1)
    alone = np.nonzero(~linked)[0]
    label[alone] = alone
    for start in np.nonzero(linked)[0]:
        if label[start] >= 0:
            continue
        label[start] = start
        frontier = np.array([start])
        while frontier.size:
            reach = np.zeros(n, dtype=bool)
            for s in range(0, frontier.size, step):
                part = frontier[s:s + step]
                reach |= ((mat @ mat[part].T) >= threshold).any(axis=1)
            frontier = np.nonzero(reach & (label < 0))[0]
            label[frontier] = start
    return label


def similar_word_edges(vectors: DataFrame, threshold: float = 0.9,
                       block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Edges (``a, b``) whose connected components equal those of the similar pairs.

    Each block pair finds the components of its own thresholded similarity
    graph and emits a star per component (smallest word to every other
    member).  Every similar pair lies in some block pair, so the union of the
    stars connects exactly what the pairs connect, while a task emits at most
    one edge per vertex even when thousands of words are mutually similar.
    """
    v = vectors.select(F.col("word").alias("id"), "vector")
    n = v.count()
    nb = block_count(n, block_rows)
    blk = F.pmod(F.xxhash64("id"), F.lit(nb)).cast("int")
    q = v.select("id", "vector", blk.alias("qb")).withColumn(
        "cb", F.explode(F.sequence(F.col("qb"), F.lit(nb - 1))))
    c = _fresh(v.select("id", "vector", blk.alias("cb")).withColumn(
        "qb", F.explode(F.sequence(F.lit(0), F.col("cb")))))

    def kernel(qdf: pd.DataFrame, cdf: pd.DataFrame) -> pd.DataFrame:
        if qdf.empty or cdf.empty:
            return _empty(_EDGE_SCHEMA)
        same = int(qdf["qb"].iloc[0]) == int(cdf["cb"].iloc[0])
        ids = qdf["id"].to_numpy(dtype=object)
        mats = [_unit_rows(qdf["vector"])]
        if not same:
            ids = np.concatenate([ids, cdf["id"].to_numpy(dtype=object)])
            mats.append(_unit_rows(cdf["vector"]))
        label = _local_components(np.vstack(mats), threshold)
        out_a, out_b = [], []
        for lab in np.unique(label):
            members = sorted(ids[label == lab].tolist())
            out_a.extend([members[0]] * (len(members) - 1))
            out_b.extend(members[1:])
        return pd.DataFrame({"a": pd.Series(out_a, dtype=object),
                             "b": pd.Series(out_b, dtype=object)})

    return (q.groupBy("qb", "cb").cogroup(c.groupBy("qb", "cb"))
            .applyInPandas(kernel, _EDGE_SCHEMA))


# The approximate search: words per cell, cells that each word searches, groups of cells in
# which it looks for them, and words from which the centres of a group are learnt at most.
CELL_WORDS = 128
PROBED_CELLS = 8
PROBED_GROUPS = 4
FIT_WORDS = 20_000


def _centres(units: np.ndarray, count: int, turns: int = 6) -> np.ndarray:
    """Directions of about ``count`` cells of unit vectors, by k-means on the cosine."""
    centres = units[:count].copy()
    for _ in range(turns):
        sums = np.zeros_like(centres)
        np.add.at(sums, (units @ centres.T).argmax(axis=1), units)
        norms = np.linalg.norm(sums, axis=1)
        centres[norms > 0] = sums[norms > 0] / norms[norms > 0, None]
    # Copies of one vector can start several cells, of which only the first gets words.
    return centres[np.unique((units @ centres.T).argmax(axis=1))]


def word_cells(vectors: DataFrame, cell_words: int = CELL_WORDS, probes: int = PROBED_CELLS) -> DataFrame:
    """The cell of each word and the cells it searches: ``word, vector, home, cells``.

    Cells have two levels.  Words are put into groups, whose number grows with
    the square root of the vocabulary, and each group is divided into cells of
    about ``cell_words`` words.  A word looks for its ``probes`` nearest cells in
    the few groups nearest to it, so it meets neither all words nor all centres.
    Centres are learnt from up to ``FIT_WORDS`` words a group; every word is
    indexed.  All centres go to each task: one per ``cell_words`` vectors of a
    model that its training held in one process.  Zero vectors are left out.
    """
    usable = stored(vectors.where(F.exists("vector", lambda x: x != 0))
                    .select("word", "vector", F.xxhash64("word").alias("order")), "word-vectors")
    n = usable.count()
    kind = usable.schema["vector"].dataType.simpleString()
    if n == 0:
        return usable.select("word", "vector", F.lit(0).alias("home"), F.array(F.lit(0)).alias("cells"))
    sample = usable.orderBy("order", "word").limit(FIT_WORDS).toPandas()
    groups = _centres(_unit_rows(sample["vector"], sample["word"]), math.ceil(math.sqrt(n / cell_words)))

    def grouped(batches):
        for pdf in batches:
            if len(pdf):
                near = _unit_rows(pdf["vector"], pdf["word"]) @ groups.T
                yield pdf.assign(group=near.argmax(axis=1).astype("int32"))

    placed = stored(usable.mapInPandas(grouped, f"word string, vector {kind}, order long, group int"), "word-groups")
    sizes = {r.group: r.words for r in placed.groupBy("group").agg(F.count("*").alias("words")).collect()}

    def divided(pdf: pd.DataFrame) -> pd.DataFrame:
        group = int(pdf["group"].iloc[0])
        found = _centres(_unit_rows(pdf.sort_values("place")["vector"]), math.ceil(sizes[group] / cell_words))
        return pd.DataFrame({"group": group, "centre": list(found)})

    place = F.row_number().over(Window.partitionBy("group").orderBy("order", "word"))
    cells = (placed.withColumn("place", place).where(F.col("place") <= FIT_WORDS)
             .groupBy("group").applyInPandas(divided, "group int, centre array<double>").toPandas()
             .sort_values("group", kind="stable"))
    centres = np.stack(cells["centre"])
    first = np.searchsorted(cells["group"], np.arange(len(groups) + 1))

    def routed(batches):
        for pdf in batches:
            if not len(pdf):
                continue
            units = _unit_rows(pdf["vector"])
            near = np.argsort(-(units @ groups.T), axis=1, kind="stable")[:, :PROBED_GROUPS]
            score = np.full((*near.shape, probes), -np.inf)
            cell = np.full(score.shape, -1)
            for group in np.unique(near):
                row, slot = np.nonzero(near == group)
                found = units[row] @ centres[first[group]:first[group + 1]].T
                top = np.argsort(-found, axis=1, kind="stable")[:, :probes]
                score[row, slot, :top.shape[1]] = np.take_along_axis(found, top, axis=1)
                cell[row, slot, :top.shape[1]] = first[group] + top
            score, cell = score.reshape(len(units), -1), cell.reshape(len(units), -1)
            best = np.take_along_axis(cell, np.argsort(-score, axis=1, kind="stable")[:, :probes], axis=1)
            yield pd.DataFrame({"word": pdf["word"], "vector": pdf["vector"], "home": best[:, 0].astype("int32"),
                                "cells": [b[b >= 0].astype("int32") for b in best]})

    return stored(placed.mapInPandas(routed, f"word string, vector {kind}, home int, cells array<int>"), "word-cells")


def approx_nearest_words(vectors: DataFrame, k: int = 10, cell_words: int = CELL_WORDS, probes: int = PROBED_CELLS,
                         block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Approximate top-``k`` neighbours: each word searches a fixed number of cells of limited size.

    See :func:`word_cells`.  A word is compared with about ``probes * cell_words``
    others however many there are.  Returned scores are exact cosines; only
    recall is traded.  Zero vectors have no direction and are not searched.
    """
    routed = word_cells(vectors, cell_words, probes)
    held = routed.select(F.col("home").alias("part"), F.col("word").alias("id"), "vector")
    asked = routed.select(F.explode("cells").alias("part"), F.col("word").alias("id"), "vector")
    return _as_neighbours(blocked_top_k(asked, held, k, block_rows))
