"""Command-line entry point: ``python -m cilex.plans.cli`` or ``spark-submit``.

``--operation_type`` names the job:

* ``model_builder``: train on the topic and store the model under ``--run_date``.
* ``report_generator``: report the synonyms of every keyword with the model of
  ``--model_date``.  It needs a destination: the search index (``--index_url``, or
  ``ES_HOST`` and ``ES_PORT``), ``--output_topic``, or a CSV table at ``--output_path``.
* ``log_extract``: copy the index hits of ``--hits`` logged from ``--start`` up to
  ``--end`` to ``--output_topic``.
* ``nightly_report`` and ``nightly_model``: copy these hits to ``--input_topic``,
  then report on exactly them, or train a model on them.  What the run writes lies
  under ``--output_path``, a new folder; the report also goes to the search index
  if ``--output_channel`` is ``ELK``, and becomes a CSV table if it is ``Excel``.
* ``corpus_stream`` and ``report_stream``: read the topic every ``--interval`` and
  write cleaned lines or reports to ``--output_path``, until the process gets a
  termination signal; the next start goes on from there.

An unknown channel or operation, or a missing option, exits with status 1.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import os
import signal
import sys
import threading
import urllib.request

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from cilex.operators import corpus as C
from cilex.operators import model as M
from cilex.operators import report as RP
from cilex.plans import jobs as J
from cilex.session import build_session, scratch_path
from cilex.sources import sinks as SK
from cilex.sources import topic as TS
from cilex.streaming import jobs as ST

ACTIONS = {"model_builder": "build_model", "report_generator": "generate_report", "log_extract": "extract_logs",
           "nightly_report": "report_hits", "nightly_model": "train_on_hits", "corpus_stream": "stream_corpus", "report_stream": "stream_report"}
# Options that an action cannot do without.
NEEDED = {"build_model": ("servers", "stop_words", "model_save_path"),
          "generate_report": ("servers", "stop_words", "model_save_path", "model_date"),
          "extract_logs": ("servers", "hits", "start", "end", "output_topic"),
          "report_hits": ("servers", "hits", "stop_words", "model_save_path", "model_date", "output_channel",
                          "output_path"),
          "train_on_hits": ("servers", "hits", "stop_words", "model_save_path", "output_path"),
          "stream_corpus": ("servers", "output_path"),
          "stream_report": ("servers", "stop_words", "model_save_path", "model_date", "output_path")}


def parse_args(argv=None) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="cilex", description=__doc__.splitlines()[0])
    p.add_argument("--input_channel", required=True)
    p.add_argument("--operation_type")
    p.add_argument("--input_topic", default="ci-logs")
    p.add_argument("--servers")
    p.add_argument("--model_date")
    p.add_argument("--model_save_path")
    p.add_argument("--stop_words", help="Parquet table of stop words (word, list_name)")
    p.add_argument("--run_date", help="model version date to write, default today (UTC)")
    p.add_argument("--max_records", type=int, help="cap raw input (first messages)")
    p.add_argument("--num_partitions", type=int, default=None,
                   help="parts in which the corpus is trained; by default its size decides")
    p.add_argument("--index_url", default=None)
    p.add_argument("--index_prefix", default=os.environ.get("ES_OUTPUT_INDEX", "ci-synonyms"))
    p.add_argument("--output_path", help="folder for the report as a wide CSV table, or for a stream's tables")
    p.add_argument("--output_channel", help="where a nightly report goes: " + " or ".join(J.REPORT_CHANNELS))
    p.add_argument("--output_topic", help="Kafka topic that receives the report or the extracted logs")
    p.add_argument("--hits", help="Parquet export of the search index")
    p.add_argument("--start", help="first log time to extract, yyyy-MM-dd HH:mm:ss in UTC")
    p.add_argument("--end", help="log time to stop before, likewise")
    p.add_argument("--interval", default="180 seconds", help="time between two batches of a stream")
    p.add_argument("--quarantine", help="write rejected records here")
    p.add_argument("--unknown_path", help="write keywords the model does not know here")
    return p.parse_args(argv)


def choose_action(input_channel: str | None, operation_type: str | None) -> str:
    """The action for an operation, or 'reject'; both are compared exactly."""
    return ACTIONS.get(operation_type, "reject") if input_channel == "Kafka" else "reject"


def index_url(args: argparse.Namespace) -> str | None:
    """Address of the search index, from the options or the environment."""
    host = os.environ.get("ES_HOST")
    return args.index_url or (f"http://{host}:{os.environ.get('ES_PORT', '9200')}" if host else None)


def problem_with(args: argparse.Namespace, action: str) -> str | None:
    """Why the options do not make a job, if they do not."""
    if action == "reject":
        return f"unsupported input channel or operation: {args.input_channel!r} {args.operation_type!r}"
    missing = [f"--{name}" for name in NEEDED[action] if not getattr(args, name)]
    if missing:
        return f"{args.operation_type} needs {', '.join(missing)}"
    if action == "generate_report" and not (args.output_path or args.output_topic or index_url(args)):
        return "the report has no destination: give --index_url, --output_topic or --output_path"
    if action == "report_hits" and args.output_channel not in J.REPORT_CHANNELS:
        return f"unknown output channel {args.output_channel!r}"
    if action == "report_hits" and args.output_channel == "ELK" and not index_url(args):
        return "the search index has no address: give --index_url"
    return None


def http_transport(url: str):
    """A bulk transport posting NDJSON lines to ``<url>/_bulk``."""
    def send(lines):
        body = ("\n".join(lines) + "\n").encode("utf-8")
        req = urllib.request.Request(f"{url.rstrip('/')}/_bulk", data=body,
                                     headers={"Content-Type": "application/x-ndjson"})
        with urllib.request.urlopen(req, timeout=60) as resp:
            return json.loads(resp.read())
    return send


def send_report(spark: SparkSession, run: RP.Report, args: argparse.Namespace) -> None:
    """Compute the report once and send it to every destination asked for."""
    path = scratch_path(spark, "report")
    run.report.write.parquet(path)
    report = spark.read.schema(run.report.schema).parquet(path)
    if args.unknown_path:
        run.unknown.write.mode("overwrite").parquet(args.unknown_path)
    if args.output_path:
        SK.write_delimited(SK.wide_report(report), args.output_path)
    if args.output_topic:
        SK.write_topic(SK.topic_messages(report), args.servers, args.output_topic)
    if url := index_url(args):
        requests = SK.index_requests(report, args.index_prefix, dt.datetime.now(dt.timezone.utc))
        SK.deliver(requests, http_transport(url))


def start_stream(spark: SparkSession, action: str, args: argparse.Namespace, stop_words: list[str]) -> StreamingQuery:
    """Start a streaming job whose tables and progress live under ``--output_path``."""
    stream = ST.read_topic_stream(spark, args.servers, args.input_topic)
    root, trigger = args.output_path.rstrip("/"), {"processingTime": args.interval}
    if action == "stream_corpus":
        return ST.stream_corpus(stream, f"{root}/lines", f"{root}/rejected", f"{root}/_progress", trigger)
    return ST.stream_report(stream, M.model_store(spark, args.model_save_path), args.model_date, stop_words,
                            f"{root}/report", f"{root}/_progress", trigger=trigger)


def wait_for_end(query: StreamingQuery) -> None:
    """Wait until the stream ends or the process is asked to terminate, then stop it."""
    asked = threading.Event()
    before = signal.signal(signal.SIGTERM, lambda *_: asked.set())
    try:
        while not query.awaitTermination(1):
            if asked.is_set():
                query.stop()
                return
    finally:
        signal.signal(signal.SIGTERM, before)


def run_on_hits(spark: SparkSession, action: str, args: argparse.Namespace, stop_words: list[str]) -> None:
    """The nightly jobs on search-index hits."""
    hits = spark.read.parquet(args.hits)

    def send(messages):
        SK.write_topic(messages, args.servers, args.input_topic)

    if action == "train_on_hits":
        run_date = args.run_date or dt.datetime.now(dt.timezone.utc).date().isoformat()
        J.nightly_model(hits, stop_words, args.model_save_path, run_date, args.output_path, args.start, args.end, send,
                        num_partitions=args.num_partitions)
        return
    url = index_url(args)
    J.nightly_report(hits, stop_words, M.model_store(spark, args.model_save_path), args.model_date, args.output_channel,
                     args.output_path, args.start, args.end, send, http_transport(url) if url else None,
                     args.index_prefix)


def main(argv=None) -> int:
    args = parse_args(argv)
    action = choose_action(args.input_channel, args.operation_type)
    if problem := problem_with(args, action):
        print(problem, file=sys.stderr)
        return 1
    spark = build_session("cilex")
    if action == "extract_logs":
        skipped = J.nightly_extract(spark.read.parquet(args.hits), args.start, args.end,
                                    lambda messages: SK.write_topic(messages, args.servers, args.output_topic))
        print(f"hits skipped for a missing source: {skipped}")
        return 0
    stop_words = C.stop_word_list(spark.read.parquet(args.stop_words)) if args.stop_words else []
    if action.startswith("stream_"):
        wait_for_end(start_stream(spark, action, args, stop_words))
        return 0
    if action.endswith("_hits"):
        run_on_hits(spark, action, args, stop_words)
        return 0
    topic = TS.read_topic(spark, args.servers, args.input_topic)
    if action == "build_model":
        run_date = args.run_date or dt.datetime.now(dt.timezone.utc).date().isoformat()
        J.build_model(topic, stop_words, args.model_save_path, run_date,
                      max_records=args.max_records, quarantine=args.quarantine,
                      num_partitions=args.num_partitions)
        return 0
    send_report(spark, J.report_job(topic, stop_words, M.model_store(spark, args.model_save_path), args.model_date), args)
    return 0


if __name__ == "__main__":
    sys.exit(main())
