"""Word-embedding models: training, the dated model store, and model checks.

The model store is a Parquet table partitioned by ``model_date``
(``<root>/model_date=YYYY-MM-DD/``) with columns ``word`` and ``vector``.
Saving a version overwrites exactly that date's partition, so versions are
replaced wholesale and other dates are untouched; loading a version reads one
partition by partition pruning.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cilex import schema as S
from cilex.operators import neighbours as NB
from cilex.operators import skipgram as SG

VECTOR_SIZE = 100
MIN_COUNT = 3
SEED = 10
WINDOW = 5
MAX_ITER = 1
STEP_SIZE = 0.025


class EmptyVocabularyError(ValueError):
    """Raised when no word reaches the minimum count, so there is nothing to train."""


class ModelVersionNotFound(LookupError):
    """Raised when the requested model date has no stored vectors."""


def _as_date(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def train_embeddings(corpus: DataFrame, vector_size: int = VECTOR_SIZE, min_count: int = MIN_COUNT,
                     seed: int = SEED, window_size: int = WINDOW, max_iter: int = MAX_ITER,
                     step_size: float = STEP_SIZE, num_partitions: int | None = None) -> DataFrame:
    """Fit skip-gram word embeddings on ``features`` arrays; return ``word, vector``.

    ``corpus`` holds one sentence per row: whole artifacts
    (``artifact_url, features``) or bounded training sentences
    (``artifact_url, partition, chunk, features``).

    The vocabulary is every token with at least ``min_count`` occurrences over
    all arrays.  Large corpora are trained in parts, side by side, whose vectors
    are averaged (see :mod:`cilex.operators.skipgram`).  ``num_partitions`` is
    the number of parts; by default the size of the corpus decides, never the
    cores or the input's partitions, so the same corpus gives the same vectors.
    """
    keys = [c for c in ("artifact_url", "partition", "chunk") if c in corpus.columns]
    how = SG.Settings(vector_size, window_size, max_iter, step_size, seed)
    vectors = SG.train(corpus, keys, min_count, how, num_partitions)
    if vectors is None:
        raise EmptyVocabularyError(f"no token occurs at least {min_count} times")
    return vectors


def model_store(spark: SparkSession, root: str) -> DataFrame:
    """All stored versions: ``model_date, word, vector``."""
    return (spark.read.schema(S.MODEL_VECTORS).parquet(root)
            .select("model_date", "word", "vector"))


def save_model_version(vectors: DataFrame, root: str, model_date) -> None:
    """Store ``word, vector`` rows as version ``model_date``, replacing that date only."""
    d = _as_date(model_date)
    (vectors.select(F.lit(d).alias("model_date"), "word", "vector")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("model_date").parquet(root))


def load_model_version(versions: DataFrame, model_date) -> DataFrame:
    """Exactly one version as ``word, vector``; a missing date is an error.

    ``versions`` is any table with ``model_date, word, vector`` (the store or a
    copy).  The existence check reads at most one row of that date.
    """
    d = _as_date(model_date)
    rows = versions.where(F.col("model_date") == F.lit(d)).select("word", "vector")
    if rows.limit(1).count() == 0:
        raise ModelVersionNotFound(f"no model version stored for {d.isoformat()}")
    return rows


def list_model_versions(versions: DataFrame) -> DataFrame:
    """Per version: word count, vector length range and all-zero vector count."""
    return versions.groupBy("model_date").agg(
        F.count(F.lit(1)).alias("words"),
        F.min(F.size("vector")).cast("int").alias("min_dimension"),
        F.max(F.size("vector")).cast("int").alias("max_dimension"),
        F.count(F.when(F.forall("vector", lambda x: x == 0), 1)).alias("zero_vectors"),
    )


def validate_model_vectors(versions: DataFrame, dimension: int = VECTOR_SIZE) -> DataFrame:
    """Rows similarity cannot use: wrong length, non-finite component or all zeros."""
    non_finite = F.exists("vector", lambda x: F.isnan(x) | x.isNull()
                          | (x == F.lit(float("inf"))) | (x == F.lit(float("-inf"))))
    problem = (F.when(F.size("vector") != dimension, F.lit("wrong_dimension"))
               .when(non_finite, F.lit("non_finite"))
               .when(F.forall("vector", lambda x: x == 0), F.lit("zero_vector")))
    return (versions.select("model_date", "word", problem.alias("problem"))
            .where(F.col("problem").isNotNull()))


def model_vocabulary_diff(versions: DataFrame, older, newer) -> DataFrame:
    """Words in exactly one of two versions: 'added' (only newer) or 'removed'."""
    a, b = _as_date(older), _as_date(newer)
    tagged = versions.where(F.col("model_date").isin(a, b)).select(
        "word", (F.col("model_date") == F.lit(a)).alias("in_a"),
        (F.col("model_date") == F.lit(b)).alias("in_b"))
    flags = tagged.groupBy("word").agg(F.max("in_a").alias("in_a"), F.max("in_b").alias("in_b"))
    return (flags.where(F.col("in_a") != F.col("in_b"))
            .select("word", F.when(F.col("in_b"), F.lit("added")).otherwise(F.lit("removed"))
                    .alias("change")))


def neighbour_overlap(versions: DataFrame, date_a, date_b, k: int = 10) -> DataFrame:
    """Per word in both versions: how many top-``k`` neighbours agree, and the first."""
    va = load_model_version(versions, date_a)
    vb = load_model_version(versions, date_b)
    shared = va.select("word").join(vb.select("word"), "word")
    na = NB.nearest_words(va, k, queries=shared)
    nb = NB.nearest_words(vb, k, queries=shared)
    common = (na.select("keyword", "synonym").join(nb.select("keyword", "synonym"),
                                                   ["keyword", "synonym"])
              .groupBy("keyword").agg(F.count(F.lit(1)).alias("overlap")))
    first_a = na.where(F.col("rank") == 1).select("keyword", F.col("synonym").alias("fa"))
    first_b = nb.where(F.col("rank") == 1).select("keyword", F.col("synonym").alias("fb"))
    return (shared.withColumnRenamed("word", "keyword")
            .join(common, "keyword", "left").join(first_a, "keyword", "left")
            .join(first_b, "keyword", "left")
            .select(F.col("keyword").alias("word"),
                    F.coalesce("overlap", F.lit(0)).cast("int").alias("overlap"),
                    F.coalesce(F.col("fa") == F.col("fb"), F.lit(False)).alias("same_first")))


def _norm(c: str):
    return F.sqrt(F.aggregate(c, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x))


def vector_drift(versions: DataFrame, date_a, date_b) -> DataFrame:
    """Per word in both versions: the cosine between its two vectors.

    Low values mark words whose neighbourhood moved between builds.  A zero
    vector, or vectors of different lengths, give similarity 0.  One join on
    the word; the cosine is a native expression.
    """
    a = load_model_version(versions, date_a).select("word", F.col("vector").alias("va"))
    b = load_model_version(versions, date_b).select("word", F.col("vector").alias("vb"))
    dot = F.aggregate(F.zip_with("va", "vb", lambda x, y: x.cast("double") * y),
                      F.lit(0.0), lambda acc, x: acc + F.coalesce(x, F.lit(0.0)))
    na, nb = _norm("va"), _norm("vb")
    same = F.size("va") == F.size("vb")
    sim = F.when(same & (na > 0) & (nb > 0), dot / (na * nb)).otherwise(F.lit(0.0))
    return a.join(b, "word").select("word", sim.alias("similarity"))


def usable_vectors(vectors: DataFrame, dimension: int = VECTOR_SIZE) -> DataFrame:
    """``word, vector`` rows without those that :func:`validate_model_vectors` would flag."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where((F.size("vector") == dimension) & finite & F.exists("vector", lambda x: x != 0))


def align_versions(newer: DataFrame, older: DataFrame, dimension: int = VECTOR_SIZE) -> DataFrame:
    """``newer`` turned to fit ``older``: ``word, vector, similarity``.

    One orthogonal matrix turns all vectors, the one that makes the cosines of
    the shared words add up highest.  Tasks add up the products of the shared
    words' unit vectors; only their sum, ``dimension`` squared numbers, reaches
    the driver.  ``similarity`` is null for words that ``older`` lacks.
    """
    old = usable_vectors(older, dimension).select("word", F.col("vector").alias("old"))
    both = usable_vectors(newer, dimension).join(old, "word", "left")

    def products(batches):
        total = np.zeros((dimension, dimension))
        for batch in batches:
            if len(batch):
                total += _units(batch["vector"]).T @ _units(batch["old"])
        yield pd.DataFrame({"i": np.arange(dimension), "row": list(total)})

    shared = both.where(F.col("old").isNotNull())
    rows = (shared.select("vector", "old").mapInPandas(products, "i int, row array<double>")
            .select("i", F.posexplode("row").alias("j", "x")).groupBy("i", "j").agg(F.sum("x").alias("x")).collect())
    matrix = np.zeros((dimension, dimension))
    for r in rows:
        matrix[r.i, r.j] = r.x
    if not matrix.any() and shared.limit(1).count() == 0:
        raise ValueError("the two versions share no usable word")
    u, _, vt = np.linalg.svd(matrix)
    turn = u @ vt

    def turned(batches):
        for batch in batches:
            if not len(batch):
                continue
            vectors = np.stack(batch["vector"]).astype(float) @ turn
            has = batch["old"].notna().to_numpy()
            cosine = np.full(len(batch), None, dtype=object)
            if has.any():
                cosine[has] = np.einsum("ij,ij->i", _units(vectors[has]), _units(batch["old"][has]))
            yield pd.DataFrame({"word": batch["word"], "vector": list(vectors), "similarity": cosine})

    return both.mapInPandas(turned, "word string, vector array<double>, similarity double")


def _units(vectors) -> np.ndarray:
    """The vectors as rows of length 1, in double precision."""
    rows = np.stack(vectors).astype(float)
    # Scaled by the largest component first, so very long vectors don't overflow.
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)
