"""Per-artifact views: statistics, keyword coverage, mean vectors and look-alikes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cilex.functions import text as X
from cilex.operators import corpus as C
from cilex.operators import graph as G
from cilex.operators import neighbours as NB
from cilex.operators import vocab as V
from cilex.operators.word_sums import summed_vectors
from cilex.session import checkpoint_dir


def artifact_statistics(flat_lines: DataFrame, stop_words: list[str]) -> DataFrame:
    """Per artifact: result, line counts, token counts and offset span.

    ``flat_lines`` are flattened, non-xunit lines.  Each line gives one row
    with a null word that stands for the line itself, and one row per token, so
    a single pass counts both.
    """
    cleaned = flat_lines.select(
        "partition", "offset", F.col("original_url").alias("artifact_url"), "result",
        X.clean_message("message").alias("cleaned_message"))
    line = F.array(F.lit(None).cast("string"))
    pos = F.struct("partition", "offset")
    per_word = (C.line_features(cleaned, stop_words)
                .select("artifact_url", "result", pos.alias("pos"),
                        (~X.is_not_blank("cleaned_message")).alias("blank"),
                        F.explode_outer(F.concat(line, "features")).alias("word"))
                .groupBy("artifact_url", "word")
                .agg(F.count(F.lit(1)).alias("n"), F.count_if("blank").alias("blank"),
                     F.min(F.when(F.col("result") != "", F.col("result"))).alias("result"),
                     F.min("pos").alias("first"), F.max("pos").alias("last")))
    is_line = F.col("word").isNull()
    zero = F.lit(0).cast("long")
    return per_word.groupBy("artifact_url").agg(
        F.coalesce(F.min("result"), F.lit("")).alias("result"),
        F.sum(F.when(is_line, F.col("n")).otherwise(zero)).alias("lines"),
        F.sum(F.when(is_line, F.col("blank")).otherwise(zero)).alias("blank_lines"),
        F.sum(F.when(is_line, zero).otherwise(F.col("n"))).alias("tokens"),
        F.count("word").alias("distinct_tokens"),
        F.min("first")["offset"].alias("first_offset"),
        F.max("last")["offset"].alias("last_offset"))


def keyword_coverage(lines: DataFrame, vectors: DataFrame, min_tokens: int = 3) -> DataFrame:
    """Per reportable artifact: keywords, how many the model knows, and the share."""
    kw = V.artifact_keywords(lines, min_tokens)
    words = vectors.select(F.col("word").alias("keyword")).distinct().withColumn("_known", F.lit(1))
    flagged = kw.join(words, "keyword", "left")
    return (flagged.groupBy("artifact_url").agg(
        F.count(F.lit(1)).alias("keywords"), F.count("_known").alias("known"))
        .select("artifact_url", "keywords", "known",
                (F.col("keywords") - F.col("known")).alias("unknown"),
                (F.col("known") / F.col("keywords")).cast("double").alias("known_share")))


def artifact_vectors(lines: DataFrame, vectors: DataFrame) -> DataFrame:
    """Mean word vector per artifact, unknown tokens diluting the mean.

    Per-(artifact, word) counts meet the model in groups of artifacts (see
    :mod:`cilex.operators.word_sums`), so no vector is shuffled for each count.
    Artifacts with no known token get a zero vector of the model's dimension.
    """
    counts = V.stored_word_counts(lines)
    totals = counts.groupBy("artifact_url").agg(F.sum("count").alias("tokens"))
    dim_row = vectors.agg(F.max(F.size("vector")).alias("d")).first()
    dim = int(dim_row.d) if dim_row and dim_row.d is not None else 0
    sums = summed_vectors(counts.select(F.col("artifact_url").alias("id"), "word", "count"), vectors).select(
        F.col("id").alias("artifact_url"), F.col("vector").alias("s"), F.col("known").alias("known_tokens"))
    zeros = F.array_repeat(F.lit(0.0), dim)
    joined = totals.join(sums, "artifact_url", "left")
    mean = F.when((F.col("tokens") == 0) | F.col("s").isNull(), zeros).otherwise(
        F.transform("s", lambda x: x / F.col("tokens")))
    return joined.select("artifact_url", F.col("tokens").cast("long").alias("tokens"),
                         F.coalesce("known_tokens", F.lit(0)).cast("long").alias("known_tokens"),
                         mean.alias("vector"))


def similar_artifacts(artifact_vecs: DataFrame, k: int = 10,
                      block_rows: int = NB.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Per artifact, the ``k`` most similar other artifacts by cosine of mean vectors.

    Exact, but only vectors of cells that can hold a near enough one are compared.
    """
    top = NB.pruned_top_k(artifact_vecs.select(F.col("artifact_url").alias("id"), "vector"), k, block_rows=block_rows)
    return top.select(F.col("query").alias("artifact_url"), "rank",
                      F.col("candidate").alias("other_url"), "similarity")


def artifact_clusters(artifact_vecs: DataFrame, threshold: float = 0.9,
                      block_rows: int = NB.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Artifacts grouped into components of mean-vector cosine at least ``threshold``.

    Returns ``artifact_url, cluster`` (the smallest URL of the component) and
    ``size``.  Built from per-block component stars, so a large family of
    look-alike logs never turns into all of its pairs.
    """
    checkpoint_dir(artifact_vecs.sparkSession)
    fixed = artifact_vecs.select(F.col("artifact_url").alias("word"), "vector").checkpoint(eager=True)
    edges = NB.similar_word_edges(fixed, threshold, block_rows)
    comp = G.connected_components(fixed.select(F.col("word").alias("node")), edges)
    return comp.select(F.col("node").alias("artifact_url"), F.col("component").alias("cluster"),
                       F.col("size").cast("long").alias("size"))
