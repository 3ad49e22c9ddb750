"""Word statistics over the corpus, computed from line-grain token rows.

Every statistic here is an aggregation of token occurrences with map-side
combining, so a heavily skewed artifact is spread over all tasks and only
per-(artifact, word) or per-word partial counts cross the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cilex.operators import corpus as C
from cilex.session import checkpoint_dir


def artifact_word_counts(lines: DataFrame) -> DataFrame:
    """``artifact_url, word, count``: occurrences of each word in each artifact."""
    return (C.token_occurrences(lines).groupBy("artifact_url", "word")
            .agg(F.count(F.lit(1)).alias("count")))


def stored_word_counts(lines: DataFrame, *extra, by_artifact: bool = False) -> DataFrame:
    """Occurrences of each word in each artifact, computed now and stored.

    For results that read the counts more than once: the lines are decoded and
    tokenized a single time.  Artifacts whose lines hold no token keep a row
    with a null word and count 0.  ``extra`` are further aggregates per
    (artifact, word) over the columns of ``lines``.  ``by_artifact`` keeps the words of an
    artifact side by side within each partition, so its URL compresses when they are shuffled.
    """
    checkpoint_dir(lines.sparkSession)
    counts = (lines.withColumn("word", F.explode_outer("features")).groupBy("artifact_url", "word")
              .agg(F.count("word").alias("count"), *extra))
    return (counts.sortWithinPartitions("artifact_url") if by_artifact else counts).checkpoint(eager=True)


def vocabulary(lines: DataFrame, min_count: int = 3) -> DataFrame:
    """Words with at least ``min_count`` occurrences over all artifacts: ``word, occurrences``."""
    counts = C.token_occurrences(lines, keep=()).groupBy("word").agg(
        F.count(F.lit(1)).alias("occurrences"))
    return counts.where(F.col("occurrences") >= min_count)


def keyword_document_frequency(lines: DataFrame) -> DataFrame:
    """Per word: total occurrences and the number of artifacts containing it."""
    return artifact_word_counts(lines).groupBy("word").agg(
        F.sum("count").cast("long").alias("occurrences"),
        F.count(F.lit(1)).alias("artifacts"))


def artifact_keywords(lines: DataFrame, min_tokens: int = 3) -> DataFrame:
    """Distinct keywords of each reportable artifact: ``artifact_url, keyword, count``.

    Reportable artifacts have at least ``min_tokens`` tokens.  A line with so many
    makes its artifact reportable by itself, so its words need no look at the
    artifact's total.  Only words of shorter lines are shuffled to meet the
    totals, which are the sums of the stored per-word counts.
    """
    marked = lines.withColumn("_enough", F.size(F.array_compact("features")) >= min_tokens)
    counts = (stored_word_counts(marked, F.max("_enough").alias("_enough"), by_artifact=True)
              .where(F.col("word").isNotNull() & F.col("artifact_url").isNotNull()))
    totals = counts.groupBy("artifact_url").agg(F.sum("count").alias("_t"))
    keep = totals.where(F.col("_t") >= min_tokens).select("artifact_url")
    return (counts.where("_enough").unionByName(counts.where("not _enough").join(keep, "artifact_url", "left_semi"))
            .select("artifact_url", F.col("word").alias("keyword"),
                    F.col("count").cast("long").alias("count")))


def approx_distinct_tokens(lines: DataFrame, min_count: int = 3, rsd: float = 0.01) -> DataFrame:
    """Sketch estimates: distinct words, and distinct words with ``min_count`` occurrences.

    Both merge HyperLogLog++ sketches over one row per word with its total.
    """
    totals = C.token_occurrences(lines, keep=()).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    frequent = F.when(F.col("n") >= min_count, F.col("word"))
    return totals.agg(F.approx_count_distinct("word", rsd).cast("long").alias("distinct_words"),
                      F.approx_count_distinct(frequent, rsd).cast("long").alias("frequent_words"))


def result_term_counts(lines: DataFrame) -> DataFrame:
    """Per (build result, word): occurrences and artifacts holding the word.

    An artifact's result is the smallest non-empty one of its lines, '' if none.
    """
    result = F.min(F.when(F.col("result") != "", F.col("result"))).alias("result")
    stored = stored_word_counts(lines, result)
    results = stored.groupBy("artifact_url").agg(F.coalesce(F.min("result"), F.lit("")).alias("result"))
    counts = stored.where(F.col("word").isNotNull()).drop("result")
    return (counts.join(results, "artifact_url")
            .groupBy("result", "word").agg(
                F.sum("count").cast("long").alias("occurrences"),
                F.count(F.lit(1)).alias("artifacts")))
