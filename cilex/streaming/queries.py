"""Streaming queries over a folder of tables.

The ``log_messages`` table of the folder is read as a file stream and run to
completion with an ``availableNow`` trigger; outputs and progress live in a
fresh folder under the session's checkpoint folder.  Each function returns
the final output table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cilex.plans import queries as Q
from cilex.session import scratch_path
from cilex.streaming import jobs as SJ


def _topic_stream(spark: SparkSession, folder: str) -> DataFrame:
    return SJ.read_topic_files(spark, f"{folder}/log_messages.parquet")


def stream_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The lines table a streaming intake of the topic leaves behind."""
    root = scratch_path(spark, "stream-corpus")
    q = SJ.stream_corpus(_topic_stream(spark, folder), f"{root}/lines", f"{root}/rejects",
                         f"{root}/checkpoint")
    q.awaitTermination()
    return SJ.read_lines_table(spark, f"{root}/lines")


def stream_report(spark: SparkSession, folder: str, model_date=None, k: int = Q.K) -> DataFrame:
    """Per micro-batch synonym reports of the topic against one model version."""
    root = scratch_path(spark, "stream-report")
    d = model_date or Q.latest_dates(spark, folder)[0]
    q = SJ.stream_report(_topic_stream(spark, folder), Q.versions(spark, folder), d,
                         Q.stop_words(spark, folder), f"{root}/report", f"{root}/checkpoint", k)
    q.awaitTermination()
    return SJ.read_report_table(spark, f"{root}/report")


def stream_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Running word counts of the topic read as a stream, as of its end."""
    root = scratch_path(spark, "stream-vocabulary")
    q = SJ.stream_vocabulary(_topic_stream(spark, folder), Q.stop_words(spark, folder),
                             f"{root}/counts", f"{root}/checkpoint")
    q.awaitTermination()
    return SJ.vocabulary_from_updates(spark, f"{root}/counts")
