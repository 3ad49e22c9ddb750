"""Run monitoring: stage funnel, file classes and late messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cilex import schema as S
from cilex.functions import text as X
from cilex.operators import corpus as C
from cilex.operators import records as R
from cilex.operators import report as RP
from cilex.operators import vocab as V
from cilex.sources import topic as TS


def corpus_funnel(topic: DataFrame, stop_words: list[str], vectors: DataFrame,
                  min_tokens: int = 3, min_count: int = 3) -> DataFrame:
    """Rows surviving each stage, from raw messages to known keyword pairs.

    Two passes over the topic: message-level stages are conditional counts
    of the decoded records; every later stage is derived from one
    per-(artifact, word) count table, checkpointed once because five counts
    read it.  Lines without tokens keep their artifact through a null word.
    """
    decoded = TS.decode_records(topic)
    flat = decoded.select(
        (F.col("status") == S.STATUS_OK).alias("ok"),
        F.coalesce("original_url", F.lit("")).alias("original_url"),
        X.clean_message(F.coalesce("message", F.lit(""))).alias("cleaned_message"))
    non_xunit = F.col("ok") & ~F.col("original_url").endswith("xunit.xml")
    kept = non_xunit & X.is_not_blank("cleaned_message")
    stages = flat.agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("ok"), 1)).alias("accepted"),
        F.count(F.when(non_xunit, 1)).alias("non_xunit"),
        F.count(F.when(kept, 1)).alias("non_blank"))
    lines = C.corpus_lines(topic, stop_words)
    awc = V.stored_word_counts(lines).withColumnRenamed("count", "n")
    per_artifact = awc.groupBy("artifact_url").agg(F.sum("n").alias("tokens"))
    totals = per_artifact.agg(
        F.count(F.lit(1)).alias("artifacts"),
        F.coalesce(F.sum("tokens"), F.lit(0)).cast("long").alias("tokens"),
        F.count(F.when(F.col("tokens") >= min_tokens, 1)).alias("reportable_artifacts"))
    reportable = per_artifact.where(F.col("tokens") >= min_tokens).select("artifact_url")
    kw = (awc.where(F.col("word").isNotNull()).join(reportable, "artifact_url", "left_semi")
          .select("artifact_url", F.col("word").alias("keyword")))
    pairs = kw.agg(F.count(F.lit(1)).alias("keyword_pairs"))
    known = RP.known_keywords(kw, vectors).agg(F.count(F.lit(1)).alias("known_pairs"))
    vocab = (awc.where(F.col("word").isNotNull()).groupBy("word").agg(F.sum("n").alias("n"))
             .where(F.col("n") >= min_count).agg(F.count(F.lit(1)).alias("vocabulary")))
    one = F.lit(1)
    wide = (stages.withColumn("_k", one).join(totals.withColumn("_k", one), "_k")
            .join(pairs.withColumn("_k", one), "_k").join(known.withColumn("_k", one), "_k")
            .join(vocab.withColumn("_k", one), "_k"))
    names = ["messages", "accepted", "non_xunit", "non_blank", "artifacts", "tokens",
             "reportable_artifacts", "keyword_pairs", "known_pairs", "vocabulary"]
    stack = "stack({}, {}) as (stage, rows)".format(
        len(names), ", ".join(f"'{n}', cast({n} as bigint)" for n in names))
    return wide.selectExpr(stack)


def file_type_counts(flat_lines: DataFrame, suffix: str = "xunit.xml") -> DataFrame:
    """Per file class: lines, lines the xunit rule removes, distinct artifact URLs."""
    return flat_lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("original_url").endswith(suffix), 1)).alias("excluded"),
        F.countDistinct("original_url").alias("artifacts"))


def late_messages(topic: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Accepted messages whose broker time lags the time written in the line.

    The log time is the first ``yyyy-MM-dd[ T]HH:mm:ss`` in the message, read
    as UTC; messages without one (or with an impossible date) are skipped.
    """
    decoded = TS.decode_records(topic, keep=("partition", "offset", "timestamp"))
    flat = R.flatten_logs(decoded, keep=("partition", "offset", "timestamp"))
    stamp = F.regexp_extract("message", X.LOG_TIME, 0)
    log_time = X.utc_timestamp(F.translate(stamp, "T", " "))
    timed = flat.select("partition", "offset", "original_url", "timestamp",
                        F.when(stamp != "", log_time).alias("log_time"))
    lag_us = F.unix_micros("timestamp") - F.unix_micros("log_time")
    return (timed.where(F.col("log_time").isNotNull() & (lag_us > threshold_seconds * 1_000_000))
            .select("partition", "offset", "original_url", "log_time",
                    F.floor(lag_us / F.lit(1_000_000)).cast("long").alias("lag_seconds")))
