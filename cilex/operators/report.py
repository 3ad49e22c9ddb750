"""The synonym report: keywords a model knows, their neighbours, numbered documents."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cilex.operators import ids as I
from cilex.operators import neighbours as NB
from cilex.operators import vocab as V
from cilex.session import checkpoint_dir


def mark_known(keywords: DataFrame, vectors: DataFrame) -> DataFrame:
    """``artifact_url, keyword, known``: whether the model has a vector for each keyword.

    :func:`known_keywords` and :func:`unknown_keywords` go by the mark where there
    is one, so keywords that are stored with it meet the model once for both.
    """
    words = vectors.select(F.col("word").alias("keyword")).distinct().withColumn("known", F.lit(True))
    return keywords.join(words, "keyword", "left").select(
        "artifact_url", "keyword", F.col("known").isNotNull().alias("known"))


def known_keywords(keywords: DataFrame, vectors: DataFrame) -> DataFrame:
    """Artifact keywords the model has a vector for: ``artifact_url, keyword``."""
    if "known" in keywords.columns:
        return keywords.where("known").select("artifact_url", "keyword")
    words = vectors.select(F.col("word").alias("keyword"))
    return keywords.join(words, "keyword", "left_semi").select("artifact_url", "keyword")


def unknown_keywords(keywords: DataFrame, vectors: DataFrame) -> DataFrame:
    """Artifact keywords the model lacks (the report skips them)."""
    if "known" in keywords.columns:
        return keywords.where("not known").select("artifact_url", "keyword")
    words = vectors.select(F.col("word").alias("keyword"))
    return keywords.join(words, "keyword", "left_anti").select("artifact_url", "keyword")


def unknown_keyword_frequency(keywords: DataFrame, vectors: DataFrame) -> DataFrame:
    """Per keyword the model lacks: artifacts and occurrences, to judge whether to retrain.

    ``keywords`` is ``artifact_url, keyword, count``; one anti join and one
    aggregation with map-side combining.
    """
    words = vectors.select(F.col("word").alias("keyword"))
    return (keywords.join(words, "keyword", "left_anti").groupBy("keyword")
            .agg(F.count(F.lit(1)).alias("artifacts"),
                 F.sum("count").cast("long").alias("occurrences")))


def attach_synonyms(known: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Every known (artifact, keyword) with each of its ranked neighbours."""
    return known.join(neighbours, "keyword").select(
        "artifact_url", "keyword", "rank", "synonym", "similarity")


def report_documents(neighbours: DataFrame) -> DataFrame:
    """Fold each keyword's ranked neighbours into ``Result``: 'synonym_<rank>' to word.

    At most k entries per keyword are collected, so each group is bounded.
    """
    entries = F.sort_array(F.collect_list(F.struct("rank", "synonym")))
    return neighbours.groupBy("keyword").agg(entries.alias("_e")).select(
        F.col("keyword").alias("Keywords"),
        F.map_from_entries(F.transform(
            "_e", lambda e: F.struct(F.concat(F.lit("synonym_"), e["rank"].cast("string")),
                                     e["synonym"]))).alias("Result"))


def number_reports(known: DataFrame) -> DataFrame:
    """Gapless ids 1..N over known pairs in (artifact_url, keyword) order.

    ``known`` is read twice, so it should be stored.  Artifacts are numbered by prefix sums
    of their pair counts (one row per artifact), and keywords are ranked
    within their artifact; a window partition holds one artifact's known
    keywords, at most the model's vocabulary.  The id is the artifact's start
    plus the rank, so recomputing any part gives the same ids.
    """
    pairs = known.select("artifact_url", "keyword")
    counts = pairs.groupBy("artifact_url").agg(F.count(F.lit(1)).alias("pairs"))
    starts = I.prefix_sums(counts, ["artifact_url"], "pairs", out="start")
    in_artifact = Window.partitionBy("artifact_url").orderBy("keyword")
    ranked = pairs.withColumn("_r", F.row_number().over(in_artifact))
    return (ranked.join(starts.select("artifact_url", "start"), "artifact_url")
            .select((F.col("start") + F.col("_r")).cast("long").alias("id"),
                    "artifact_url", "keyword"))


def report_diff(keywords: DataFrame, older: DataFrame, newer: DataFrame, k: int = 10) -> DataFrame:
    """Which neighbours entered or left each artifact keyword's top ``k`` between two models.

    ``keywords`` holds ``artifact_url, keyword``; ``older`` and ``newer`` are
    ``word, vector``.  Returns ``artifact_url, keyword, neighbour, change,
    rank`` with the rank in the list that has the neighbour.  Lists are compared
    once per word, then joined to the artifacts that hold it.
    """
    words = keywords.select(F.col("keyword").alias("word"))

    def top(vectors: DataFrame, rank: str) -> DataFrame:
        return NB.nearest_words(vectors, k, queries=words).select(
            "keyword", F.col("synonym").alias("neighbour"), F.col("rank").alias(rank))

    both = top(older, "old_rank").join(top(newer, "new_rank"), ["keyword", "neighbour"], "full_outer")
    changed = both.where(F.col("old_rank").isNull() | F.col("new_rank").isNull()).select(
        "keyword", "neighbour",
        F.when(F.col("old_rank").isNull(), F.lit("entered")).otherwise(F.lit("left")).alias("change"),
        F.coalesce("new_rank", "old_rank").alias("rank"))
    return keywords.join(changed, "keyword").select("artifact_url", "keyword", "neighbour", "change", "rank")


class Report(NamedTuple):
    """A report run: the numbered documents and the keywords it had to skip."""
    report: DataFrame
    unknown: DataFrame


def generate_report(lines: DataFrame, vectors: DataFrame, k: int = 10,
                    min_tokens: int = 3) -> Report:
    """Numbered report documents: ``id, artifact_url, Keywords, Result``.

    ``lines`` is the corpus at line grain, ``vectors`` one loaded model
    version.  Neighbours are computed once per distinct known keyword (not per
    artifact), folded into one map per keyword, and joined back to the
    numbered (artifact, keyword) pairs.
    """
    checkpoint_dir(lines.sparkSession)
    # Stored once: the numbering, the neighbour search and the list of unknown keywords read it.
    keywords = mark_known(V.artifact_keywords(lines, min_tokens), vectors).checkpoint(eager=True)
    known = known_keywords(keywords, vectors)
    unknown = unknown_keywords(keywords, vectors)
    numbered = number_reports(known)
    neighbours = NB.nearest_words(vectors, k, queries=known.select(F.col("keyword").alias("word")))
    docs = report_documents(neighbours)
    report = (numbered.join(docs, numbered["keyword"] == docs["Keywords"], "left")
              .select("id", "artifact_url", F.col("keyword").alias("Keywords"),
                      F.coalesce("Result", F.create_map().cast("map<string,string>"))
                      .alias("Result")))
    return Report(report, unknown)
