"""Report sinks: search index, output topic, and a wide delimited table."""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOC_TYPE = "log"
BULK_BATCH = 500


def stamp_run(prefix: str, run_time: dt.datetime) -> str:
    """Index name of a run: ``<prefix>-yyyy-MM-dd-HH-mm-ss`` of the UTC run time."""
    if run_time.tzinfo is not None:
        run_time = run_time.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return f"{prefix}-{run_time.strftime('%Y-%m-%d-%H-%M-%S')}"


def index_requests(report: DataFrame, prefix: str, run_time: dt.datetime) -> DataFrame:
    """One index request per report row: ``index_name, doc_type, doc_id, body``.

    ``body`` holds exactly ``Keywords`` and ``Result``; the document id is the
    report id, so a rerun with the same run time overwrites the same documents.
    """
    return report.select(
        F.lit(stamp_run(prefix, run_time)).alias("index_name"),
        F.lit(DOC_TYPE).alias("doc_type"),
        F.col("id").cast("long").alias("doc_id"),
        F.to_json(F.struct("Keywords", "Result")).alias("body"))


def bulk_lines(rows: Iterable) -> list[str]:
    """Newline-delimited bulk payload lines (action, then source) for index rows."""
    out = []
    for r in rows:
        out.append(json.dumps({"index": {"_index": r.index_name, "_type": r.doc_type,
                                         "_id": r.doc_id}}))
        out.append(r.body)
    return out


def write_bulk_files(requests: DataFrame, path: str) -> None:
    """Write the requests as bulk NDJSON text files (for offline loading)."""
    action = F.to_json(F.struct(F.struct(
        F.col("index_name").alias("_index"), F.col("doc_type").alias("_type"),
        F.col("doc_id").alias("_id")).alias("index")))
    lines = requests.select(F.array(action, F.col("body")).alias("l")).select(
        F.explode("l").alias("value"))
    lines.write.mode("overwrite").text(path)


def deliver(requests: DataFrame, transport: Callable[[list[str]], dict],
            batch_size: int = BULK_BATCH) -> None:
    """Send requests from the executors in bulk batches; fail on any rejected document.

    ``transport`` takes a batch of bulk lines and returns the index's response
    (``{"errors": bool, ...}``).  Each task sends its own partition, so
    delivery is as parallel as the report; a failed task is retried by Spark
    and re-sends documents under the same ids, which the index overwrites.
    """
    def send(rows):
        batch = []
        for r in rows:
            batch.append(r)
            if len(batch) >= batch_size:
                _send(transport, batch)
                batch = []
        if batch:
            _send(transport, batch)

    requests.foreachPartition(send)


def _send(transport, batch) -> None:
    response = transport(bulk_lines(batch))
    if response is None or response.get("errors"):
        raise RuntimeError(f"index rejected documents: {response!r}"[:2000])


def topic_messages(report: DataFrame) -> DataFrame:
    """Report rows as topic messages: key = id text, value = JSON document."""
    return report.select(
        F.encode(F.col("id").cast("string"), "UTF-8").alias("key"),
        F.encode(F.to_json(F.struct(F.col("id").cast("long").alias("id"), "artifact_url",
                                    "Keywords", "Result")), "UTF-8").alias("value"))


def write_topic(messages: DataFrame, servers: str, topic: str) -> None:
    """Publish ``key, value`` rows to a Kafka topic (one producer per task)."""
    (messages.select("key", "value").write.format("kafka")
     .option("kafka.bootstrap.servers", servers).option("topic", topic).save())


def wide_report(report: DataFrame, k: int = 10) -> DataFrame:
    """One column per neighbour rank: ``id, artifact_url, keyword, synonym_1..k``."""
    cols = [F.try_element_at("Result", F.lit(f"synonym_{r}")).alias(f"synonym_{r}")
            for r in range(1, k + 1)]
    return report.select("id", "artifact_url", F.col("Keywords").alias("keyword"), *cols)


def write_delimited(table: DataFrame, path: str, sep: str = ",") -> None:
    """Delimited text with a header line; values with the delimiter or quotes are quoted."""
    (table.write.mode("overwrite").option("header", True).option("sep", sep)
     .option("quoteAll", False).option("escape", '"').csv(path))
