"""The jobs of the application: build a model, generate a report, and their nightly runs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cilex.operators import corpus as C
from cilex.operators import model as M
from cilex.operators import report as RP
from cilex.session import scratch_path
from cilex.sources import index as IX
from cilex.sources import sinks as SK
from cilex.sources import topic as TS


def build_model(topic: DataFrame, stop_words: list[str], store_root: str, run_date,
                max_records: int | None = None, quarantine: str | None = None,
                **train_args) -> DataFrame:
    """Nightly build: topic -> corpus -> word vectors -> store under ``run_date``.

    The corpus is fed to training as bounded sentences (consecutive line
    ranges of each artifact) so no artifact becomes one oversized row.

    ``max_records`` caps the raw input at the first messages in (partition,
    offset) order before any decoding, as the original training run did.
    Rejected records go to ``quarantine`` when given.  An empty vocabulary
    raises before anything is written.  Returns the stored version.
    """
    if max_records is not None:
        topic = TS.first_records(topic, max_records)
    d = run_date if isinstance(run_date, dt.date) else dt.date.fromisoformat(str(run_date))
    # Decoded once: rejects and training data come from the same read of the topic.
    decoded = TS.store_decoded(topic, scratch_path(topic.sparkSession, "decoded"))
    # Rejects of a run sit beside the model store, in a folder Parquet readers
    # of the store skip ('_' prefix); a rerun of the date replaces them.
    (TS.rejected_records(decoded).write.mode("overwrite")
     .parquet(quarantine or f"{store_root.rstrip('/')}/_rejected/{d.isoformat()}"))
    sentences = C.training_sentences(C.decoded_corpus_lines(decoded, stop_words))
    vectors = M.train_embeddings(sentences, **train_args)
    M.save_model_version(vectors, store_root, d)
    return (M.model_store(topic.sparkSession, store_root)
            .where(F.col("model_date") == F.lit(d)))


def report_job(topic: DataFrame, stop_words: list[str], versions: DataFrame, model_date,
               k: int = 10, failed: bool = False) -> RP.Report:
    """Report for every known keyword of every artifact against version ``model_date``.

    The version is checked once (an error when absent); reading it is a
    partition-pruned scan of the store, shared by the keyword join and the
    neighbour search.
    """
    vectors = M.load_model_version(versions, model_date)
    lines = C.corpus_lines(topic, stop_words, failed=failed)
    return RP.generate_report(lines, vectors, k)


def quarantine_records(topic: DataFrame, path: str) -> None:
    """Write the messages that cannot become log lines, with the reason, to ``path``."""
    TS.split_invalid_records(topic).write.mode("overwrite").parquet(path)


def nightly_extract(hits: DataFrame, start, end, write) -> int:
    """Copy index hits logged in ``[start, end)`` to the log topic.

    ``write`` publishes the ``key, value`` messages (for Kafka,
    ``lambda m: sinks.write_topic(m, servers, topic)``).  Returns the number of
    hits skipped because their source record is missing.
    """
    extract = IX.extract_logs(hits, start, end)
    write(extract.messages.select("key", "value"))
    return int(extract.skipped.first().skipped_no_source)


class PulledLogs(NamedTuple):
    """Messages pulled into the log topic, their copy as topic rows, and the hits left out."""
    topic: DataFrame
    skipped: int


def pull_logs(hits: DataFrame, start, end, folder: str,
              send: Callable[[DataFrame], None] | None = None) -> PulledLogs:
    """Send the index hits logged in ``[start, end)`` to the log topic; keep a copy in ``folder``.

    ``send`` publishes the ``key, value`` messages (for Kafka,
    ``lambda m: sinks.write_topic(m, servers, topic)``).  The copy,
    ``<folder>/log_topic``, has positions like a topic's, in the log order of
    every artifact, so a job can read exactly what this run pulled.
    ``<folder>/skipped_hits`` counts hits without a source record.
    """
    spark = hits.sparkSession
    extract = IX.extract_logs(hits, start, end)
    # A value starts with its log time, so messages of a key sort by time.
    ordered = (extract.messages.select("key", "value").repartitionByRange("key", "value")
               .sortWithinPartitions("key", "value"))
    task = F.spark_partition_id()
    copy = ordered.select("key", "value", task.alias("partition"), (
        F.monotonically_increasing_id() - F.shiftleft(task.cast("long"), 33)).alias("offset"))
    copy.write.parquet(f"{folder}/log_topic")
    extract.skipped.write.parquet(f"{folder}/skipped_hits")
    topic = spark.read.schema(copy.schema).parquet(f"{folder}/log_topic")
    if send:
        send(topic.select("key", "value"))
    return PulledLogs(topic, int(spark.read.schema(extract.skipped.schema).parquet(f"{folder}/skipped_hits").first()[0]))


REPORT_CHANNELS = ("ELK", "Excel")


def nightly_report(hits: DataFrame, stop_words: list[str], versions: DataFrame, model_date, channel: str,
                   folder: str, start=None, end=None, send: Callable[[DataFrame], None] | None = None,
                   transport: Callable[[list[str]], dict] | None = None, prefix: str = "ci-synonyms",
                   run_time: dt.datetime | None = None, k: int = 10) -> DataFrame:
    """Nightly report: index hits -> log topic -> synonym report -> index or table.

    The output channel and the model version are checked before anything is
    written.  ``ELK`` delivers one document per row to the search index through
    ``transport`` (without one, as bulk files in ``<folder>/report_index``);
    ``Excel`` writes the wide table to ``<folder>/report_table``.  Beside them
    ``folder``, which must be new, gets ``log_topic``, ``skipped_hits``,
    ``rejected_records`` and ``unknown_keywords``.  Returns the report; a window
    without hits gives an empty one.
    """
    if channel not in REPORT_CHANNELS:
        raise ValueError(f"unknown output channel {channel!r}: expected one of {', '.join(REPORT_CHANNELS)}")
    vectors = M.load_model_version(versions, model_date)
    folder = folder.rstrip("/")
    spark = hits.sparkSession
    topic = pull_logs(hits, start, end, folder, send).topic
    decoded = TS.store_decoded(topic, scratch_path(spark, "decoded"))
    TS.rejected_records(decoded).write.parquet(f"{folder}/rejected_records")
    run = RP.generate_report(C.decoded_corpus_lines(decoded, stop_words), vectors, k)
    run.unknown.write.parquet(f"{folder}/unknown_keywords")
    run.report.write.parquet(f"{folder}/report")
    report = spark.read.schema(run.report.schema).parquet(f"{folder}/report")
    if channel == "Excel":
        SK.write_delimited(SK.wide_report(report, k), f"{folder}/report_table")
        return report
    requests = SK.index_requests(report, prefix, run_time or dt.datetime.now(dt.timezone.utc))
    if transport:
        SK.deliver(requests, transport)
    else:
        SK.write_bulk_files(requests, f"{folder}/report_index")
    return report


def nightly_model(hits: DataFrame, stop_words: list[str], store_root: str, run_date, folder: str,
                  start=None, end=None, send: Callable[[DataFrame], None] | None = None,
                  **train_args) -> DataFrame:
    """Nightly training: index hits -> log topic -> word embeddings, stored under ``run_date``.

    ``folder`` gets the pulled messages and the count of skipped hits, as
    :func:`pull_logs` says; the rest is :func:`build_model` on these messages.
    """
    pulled = pull_logs(hits, start, end, folder.rstrip("/"), send)
    return build_model(pulled.topic, stop_words, store_root, run_date, **train_args)
