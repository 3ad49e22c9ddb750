"""Skip-gram word vectors, trained side by side on parts of a corpus.

Spark deals the sentences to parts of limited size, counts the words, trains
every part from the same start and averages the vectors that a word got in the
parts holding it.  No task reads the whole corpus or the whole vocabulary.
Everything random follows from the seed, the words and the sentences, so equal
corpora give equal vectors whatever their partitioning.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cilex.session import stored

PART_WORDS = 3_000_000
"""Words of the corpus, repeats counted, that one part holds on average at most."""

# A step learns from RUNS runs of RUN_WORDS words each, drawn from all over the part.
RUN_WORDS = 64
RUNS = 8
NOISE = 5
_AVERAGED_AT_ONCE = 500_000


class Settings(NamedTuple):
    """How vectors are trained."""
    size: int
    window: int
    passes: int
    step: float
    seed: int


def _start(hashes: np.ndarray, size: int) -> np.ndarray:
    """The vectors that words start from: small, random, and the same in every part."""
    x = hashes.astype(np.int64).view(np.uint64)[:, None] + (
        np.arange(1, size + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return (((x >> np.uint64(40)) / 2.0**24 - 0.5) / size).astype(np.float32)


def train_part(words: np.ndarray, sentence: np.ndarray, vectors: np.ndarray, how: Settings) -> np.ndarray:
    """Skip-gram with noise words over one part's text.

    ``words`` are rows of ``vectors``, in reading order; ``sentence`` numbers the
    sentence of each.  Every word is paired with those up to a random reach, at
    most ``how.window``, on both sides.  A step adds up the pairs of its runs by
    word, so it is a few small matrix products; noise words are weighed by their
    chance instead of being drawn.
    """
    rng = np.random.default_rng(how.seed)
    w = how.window
    starts = np.arange(0, len(words), RUN_WORDS)
    span = np.arange(RUN_WORDS + 2 * w)
    # Room on both sides for the words around the first and the last one.
    words = np.pad(words, (w, w + RUN_WORDS))
    sentence = np.pad(sentence, (w, w + RUN_WORDS), constant_values=-1)
    context = np.zeros_like(vectors)
    # Step after step reuses this memory, as claiming it anew takes longer than the sums.
    memory = np.empty((3, (RUNS * len(span)) ** 2), dtype=np.float32)
    steps = how.passes * -(-len(starts) // RUNS)
    done = 0
    for _ in range(how.passes):
        order = rng.permutation(starts)
        for first in range(0, len(order), RUNS):
            at = order[first:first + RUNS, None] + span
            near = sentence[at]
            kinds, local = np.unique(words[at], return_inverse=True)
            local, n = local.reshape(at.shape), len(kinds)
            centre, own = local[:, w:w + RUN_WORDS], near[:, w:w + RUN_WORDS]
            reach = np.where(own < 0, 0, rng.integers(1, w + 1, own.shape))
            pairs = []
            for away in (*range(-w, 0), *range(1, w + 1)):
                there = slice(w + away, w + away + RUN_WORDS)
                met = (near[:, there] == own) & (reach >= abs(away))
                pairs.append(centre[met] * n + local[:, there][met])
            count, pull, odds = memory[:, :n * n].reshape(3, n, n)
            count[:] = np.bincount(np.concatenate(pairs), minlength=n * n).reshape(n, n)
            rate = np.float32(how.step * max(1 - done / steps, 1e-4))
            done += 1
            held = count.sum(axis=1)
            noise = count.sum(axis=0) ** 0.75
            noise *= NOISE / max(noise.sum(), 1)
            x, y = vectors[kinds], context[kinds]
            # pull = count - (count + expected noise) * sigmoid(x y)
            np.clip(np.matmul(-x, y.T, out=odds), -30, 30, out=odds)
            np.exp(odds, out=odds)
            odds += 1
            np.multiply(held[:, None], noise, out=pull)
            pull += count
            pull /= odds
            np.subtract(count, pull, out=pull)
            # A word in very many pairs of a step would overshoot with the full rate for each.
            vectors[kinds] += np.minimum(rate, 1 / np.maximum(held, 1))[:, None] * (pull @ y)
            weight = np.maximum(count.sum(axis=0), held.sum() * noise)
            context[kinds] += np.minimum(rate, 1 / np.maximum(weight, 1))[:, None] * (pull.T @ x)
    return vectors


def _vector_column(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]),
                                    pa.array(rows.astype(np.float32).ravel()))


def _trainer(how: Settings):
    def train(sentences: pa.Table, words: pa.Table) -> pa.Table:
        words = words.sort_by("word")
        # Sentences arrive in any order; equal keys belong to equal sentences.
        lists = sentences.sort_by("key")["features"].combine_chunks()
        code = pc.index_in(lists.flatten(), value_set=words["word"].combine_chunks())
        known = code.is_valid().to_numpy(zero_copy_only=False)
        vectors = train_part(code.drop_null().to_numpy().astype(np.int64),
                             pc.list_parent_indices(lists).to_numpy()[known],
                             _start(words["start"].to_numpy(), how.size), how)
        return pa.table({"word": words["word"], "part": words["part"], "count": words["count"],
                         "vector": _vector_column(vectors)})
    return train


def _average(rows: pa.Table) -> pa.Table:
    """Each word's mean vector over the parts, weighed by its occurrences there."""
    # In a fixed order, as sums of fractions depend on it.
    rows = rows.sort_by([("word", "ascending"), ("part", "ascending")])
    kinds = rows["word"].combine_chunks().dictionary_encode()
    code = kinds.indices.to_numpy()
    first = np.flatnonzero(np.r_[True, np.diff(code) != 0])
    count = rows["count"].to_numpy().astype(np.float64)
    flat = rows["vector"].combine_chunks().flatten().to_numpy()
    sums = np.add.reduceat(flat.reshape(len(rows), -1) * count[:, None], first)
    return pa.table({"word": kinds.dictionary, "vector": _vector_column(sums / np.add.reduceat(count, first)[:, None])})


def train(corpus: DataFrame, keys: list[str], min_count: int, how: Settings, parts: int | None = None) -> DataFrame | None:
    """``word, vector`` for every word that occurs at least ``min_count`` times in ``features``; None without any.

    ``keys`` are the columns that tell sentences apart.  ``parts`` is the number
    of parts; by default it grows with the corpus.
    """
    key = F.xxhash64(*keys, "features")
    sentences = stored(corpus.select(key.alias("key"), "features"), "sentences")
    if parts is None:
        total = sentences.agg(F.sum(F.greatest(F.size("features"), F.lit(0)))).first()[0] or 0
        parts = max(1, -(-total // PART_WORDS))
    dealt = sentences.select(F.pmod("key", F.lit(parts)).cast("int").alias("part"), "key", "features")
    held = stored(dealt.select("part", F.explode("features").alias("word")).where("word is not null")
                  .groupBy("part", "word").agg(F.count(F.lit(1)).alias("count")), "part-words")
    vocabulary = held.groupBy("word").agg(F.sum("count").alias("n")).where(F.col("n") >= min_count).select("word")
    words = stored(held.join(vocabulary, "word").select(
        "part", "word", "count", F.xxhash64("word", F.lit(how.seed)).alias("start")), "known-words")
    if words.isEmpty():
        return None
    trained = stored(dealt.join(F.broadcast(words.select("part").distinct()), "part", "left_semi").groupBy("part")
                     .cogroup(words.groupBy("part"))
                     .applyInArrow(_trainer(how), "word string, part int, count long, vector array<float>"), "part-vectors")
    groups = -(-trained.count() // _AVERAGED_AT_ONCE)
    return stored(trained.groupBy(F.pmod(F.xxhash64("word"), F.lit(groups)).alias("group"))
                  .applyInArrow(_average, "word string, vector array<float>"), "word-vectors")
