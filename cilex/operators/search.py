"""Search the logs for lines that mean the same as a given error text."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cilex.functions import text as X
from cilex.operators.word_sums import summed_vectors
from cilex.session import stored


def _digest() -> Column:
    return F.unhex(F.md5(F.array_join("features", " "))).alias("id")


def text_vectors(texts: DataFrame, vectors: DataFrame) -> DataFrame:
    """``id, vector``: the summed word vectors of every distinct token list (``id, features``).

    Repeated words count each time; lists without a known word give no row.
    """
    # Stored as lists: the sums read them several times, and a list is one row however many words it has.
    distinct = stored(texts.groupBy("id").agg(F.first("features").alias("features")), "distinct-texts")
    words = distinct.select("id", F.explode_outer("features").alias("word"), F.lit(1).alias("count"))
    return summed_vectors(words, vectors).select("id", "vector")


def search_similar_failures(lines: DataFrame, vectors: DataFrame, query: str, stop_words: list[str],
                            k: int = 10) -> DataFrame:
    """The ``k`` artifacts with the line closest in meaning to ``query``.

    ``lines`` are clean lines, ``vectors`` the usable ones of a model version.
    The query becomes one constant vector.  Lines with the same words in the same order
    are compared once, and each artifact keeps its best line while they are
    aggregated.  A query without a known word is an error.
    """
    spark = lines.sparkSession
    asked = spark.range(1).select(X.features(X.clean_message(F.lit(query)), stop_words).alias("features"))
    found = text_vectors(asked.withColumn("id", F.lit(b"")), vectors).first()
    norm = math.sqrt(sum(x * x for x in found.vector)) if found else 0.0
    if not norm:
        raise ValueError(f"the model knows no word of the query: {query!r}")
    unit = F.array(*[F.lit(x / norm) for x in found.vector])

    # Written before any shuffle: the words are then only shuffled to find the distinct lists, and the
    # places of the lines only to meet their similarities.
    texts = stored(
        lines.select("artifact_url", F.struct("partition", "offset").alias("at"),
                     X.features("cleaned_message", stop_words).alias("features"))
        .select("artifact_url", "at", "features", _digest()), "line-words")
    dot = F.aggregate(F.zip_with("vector", unit, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    close = (text_vectors(texts, vectors).withColumn("length", length).where(F.col("length") > 0)
             .select("id", F.round(dot / F.col("length"), 6).alias("similarity")))
    best = (texts.select("id", "artifact_url", "at").join(close, "id").groupBy("artifact_url")
            .agg(F.min(F.struct((-F.col("similarity")).alias("distance"), "at")).alias("best"))
            .orderBy("best.distance", "artifact_url").limit(k).collect())
    # At most k rows: their texts are fetched by position, which reaches the scan.
    ranked = spark.createDataFrame(
        [(query, i, r.artifact_url, -r.best.distance + 0.0, r.best["at"].partition, r.best["at"].offset)
         for i, r in enumerate(best, start=1)],
        "query string, rank int, artifact_url string, similarity double, partition int, offset long")
    wanted = (lines.where(F.col("partition").isin([r.best["at"].partition for r in best])
                          & F.col("offset").isin([r.best["at"].offset for r in best]))
              .select("partition", "offset", "cleaned_message"))
    return wanted.join(F.broadcast(ranked), ["partition", "offset"]).select(*ranked.columns, "cleaned_message")
