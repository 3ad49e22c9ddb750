"""Search-index hits: as records for the corpus, and as messages for the topic."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cilex import schema as S
from cilex.functions import text as X

INDEX_ORDER = ("logged_at", "seq_no", "doc_id")


def unique_hits(hits: DataFrame) -> DataFrame:
    """One row per (index_name, doc_id): hits exported twice count once."""
    return hits.dropDuplicates(["index_name", "doc_id"])


def decode_hits(hits: DataFrame) -> DataFrame:
    """Status and flat fields of each unique hit.

    ``status`` is ``no_source``, ``no_ci_job`` or ``no_artifacts`` for hits that
    cannot become log lines, else ``ok``.
    """
    src = F.col("source")
    status = (F.when(src.isNull(), F.lit("no_source"))
              .when(src["ci_job"].isNull(), F.lit(S.STATUS_NO_CI_JOB))
              .when(src["ci_job"]["artifacts"].isNull(), F.lit(S.STATUS_NO_ARTIFACTS))
              .otherwise(F.lit(S.STATUS_OK)))
    return unique_hits(hits).select(
        "index_name", "doc_id", "seq_no", src["logged_at"].alias("logged_at"),
        status.alias("status"),
        src["message"].alias("message"),
        src["ci_job"]["result"].alias("result"),
        src["ci_job"]["artifacts"]["name"].alias("artifact_name"),
        src["ci_job"]["artifacts"]["original_url"].alias("original_url"))


def rejected_hits(hits: DataFrame) -> DataFrame:
    """Hits set aside, with the reason."""
    return (decode_hits(hits).where(F.col("status") != S.STATUS_OK)
            .select("index_name", "doc_id", F.col("status").alias("reason")))


def _utc(t):
    """A window bound: ``yyyy-MM-dd HH:mm:ss`` text read as UTC, or a timestamp value."""
    if isinstance(t, str):
        return X.utc_timestamp(t)
    return F.lit(t)


class Extract(NamedTuple):
    """Messages for the log topic and the count of hits skipped for a missing source."""
    messages: DataFrame
    skipped: DataFrame


def extract_logs(hits: DataFrame, start=None, end=None) -> Extract:
    """Hits logged in ``[start, end)`` as topic messages (``key``, ``value``).

    A bound that is None is open; hits without a log time are never sent.

    ``key`` is the artifact URL in UTF-8 (null when any part of the path is
    null); ``value`` is the JSON source record, ``logged_at`` as ISO-8601 UTC.
    The time filter is on a nested field, which Parquet scans push down.
    """
    src = F.col("source")
    in_window = src["logged_at"].isNotNull()
    if start is not None:
        in_window &= src["logged_at"] >= _utc(start)
    if end is not None:
        in_window &= src["logged_at"] < _utc(end)
    # Copies of a hit are identical rows, so filtering before de-duplicating
    # keeps the same hits while the window reaches the Parquet scan and only
    # the window's hits are shuffled.
    sent = unique_hits(hits.where(src.isNotNull() & in_window))
    body = F.struct(src["logged_at"].alias("logged_at"), src["message"].alias("message"),
                    src["ci_job"].alias("ci_job"), src["host"].alias("host"))
    json_options = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"}
    messages = sent.select(
        "index_name", "doc_id",
        F.encode(src["ci_job"]["artifacts"]["original_url"], "UTF-8").alias("key"),
        F.encode(F.to_json(body, json_options), "UTF-8").alias("value"))
    skipped = (unique_hits(hits.where(src.isNull()).select("index_name", "doc_id"))
               .agg(F.count(F.lit(1)).alias("skipped_no_source")))
    return Extract(messages, skipped)
