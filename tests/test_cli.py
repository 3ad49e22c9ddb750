"""Argument handling of the command-line entry point."""

from __future__ import annotations

import datetime as dt
import os
import signal

from cilex.plans import cli
from tests.conftest import data_dir


def test_actions_are_chosen_exactly():
    assert cli.choose_action("Kafka", "model_builder") == "build_model"
    assert cli.choose_action("Kafka", "report_generator") == "generate_report"
    assert cli.choose_action("kafka", "model_builder") == "reject"
    assert cli.choose_action("File", "model_builder") == "reject"
    assert cli.choose_action("Kafka", None) == "reject"


def test_unknown_operation_exits_with_status_1():
    assert cli.main(["--input_channel", "File", "--model_save_path", "/nowhere"]) == 1
    assert cli.main(["--input_channel", "Kafka", "--operation_type", "x",
                     "--model_save_path", "/nowhere"]) == 1


def test_missing_options_and_destinations_exit_with_status_1(monkeypatch, capsys):
    monkeypatch.delenv("ES_HOST", raising=False)
    kafka = ["--input_channel", "Kafka", "--servers", "broker.invalid:9092", "--stop_words", "/nowhere"]
    assert cli.main([*kafka, "--operation_type", "log_extract"]) == 1
    assert "--hits" in capsys.readouterr().err
    assert cli.main([*kafka, "--operation_type", "report_generator", "--model_save_path", "/nowhere",
                     "--model_date", "2026-03-01"]) == 1
    assert "destination" in capsys.readouterr().err


def stand_in_topic(spark, monkeypatch, folder):
    """Replace Kafka by the topic table for reads and by a list for writes."""
    sent = []
    monkeypatch.delenv("ES_HOST", raising=False)
    monkeypatch.setattr(cli.TS, "read_topic", lambda *a: spark.read.parquet(f"{folder}/log_messages.parquet"))
    monkeypatch.setattr(cli.SK, "write_topic", lambda messages, servers, topic: sent.append((topic, messages.count())))
    return sent


def test_report_goes_to_topic_and_table(spark, scratch, monkeypatch):
    folder = data_dir("sf0.001")
    sent = stand_in_topic(spark, monkeypatch, folder)
    vectors = spark.read.parquet(f"{folder}/model_vectors.parquet")
    day: dt.date = vectors.selectExpr("max(model_date)").first()[0]
    vectors.write.partitionBy("model_date").parquet(f"{scratch}/models")
    assert cli.main(["--input_channel", "Kafka", "--operation_type", "report_generator",
                     "--servers", "broker.invalid:9092", "--stop_words", f"{folder}/stop_words.parquet",
                     "--model_save_path", f"{scratch}/models", "--model_date", day.isoformat(),
                     "--output_topic", "reports", "--output_path", f"{scratch}/csv"]) == 0
    rows = spark.read.option("header", True).csv(f"{scratch}/csv").count()
    assert rows > 0 and sent == [("reports", rows)]


def test_log_extract_sends_the_window(spark, monkeypatch):
    folder = data_dir("sf0.001")
    sent = stand_in_topic(spark, monkeypatch, folder)
    assert cli.main(["--input_channel", "Kafka", "--operation_type", "log_extract",
                     "--servers", "broker.invalid:9092", "--hits", f"{folder}/indexed_logs.parquet",
                     "--start", "1970-01-01 00:00:00", "--end", "2100-01-01 00:00:00",
                     "--output_topic", "ci-logs"]) == 0
    assert sent[0][0] == "ci-logs" and sent[0][1] > 0


def test_corpus_stream_writes_lines(spark, scratch, monkeypatch):
    folder = data_dir("sf0.001")
    monkeypatch.setattr(cli.ST, "read_topic_stream",
                        lambda *a: cli.ST.read_topic_files(spark, f"{folder}/log_messages.parquet"))
    args = cli.parse_args(["--input_channel", "Kafka", "--operation_type", "corpus_stream",
                           "--servers", "broker.invalid:9092", "--output_path", scratch, "--interval", "1 second"])
    query = cli.start_stream(spark, "stream_corpus", args, [])
    query.processAllAvailable()
    query.stop()
    assert cli.ST.read_lines_table(spark, f"{scratch}/lines").count() > 0


def test_nightly_report_of_a_window(spark, scratch, monkeypatch, capsys):
    folder = data_dir("sf0.001")
    sent = stand_in_topic(spark, monkeypatch, folder)
    vectors = spark.read.parquet(f"{folder}/model_vectors.parquet")
    day: dt.date = vectors.selectExpr("max(model_date)").first()[0]
    vectors.write.partitionBy("model_date").parquet(f"{scratch}/models")
    args = ["--input_channel", "Kafka", "--operation_type", "nightly_report", "--servers", "broker.invalid:9092",
            "--hits", f"{folder}/indexed_logs.parquet", "--stop_words", f"{folder}/stop_words.parquet",
            "--model_save_path", f"{scratch}/models", "--model_date", day.isoformat(), "--output_path", f"{scratch}/run"]
    assert cli.main([*args, "--output_channel", "excel"]) == 1 and not sent
    assert cli.main([*args, "--output_channel", "ELK"]) == 1 and "--index_url" in capsys.readouterr().err
    assert cli.main([*args, "--output_channel", "Excel"]) == 0
    assert sent == [("ci-logs", spark.read.parquet(f"{scratch}/run/log_topic").count())]
    assert spark.read.option("header", True).csv(f"{scratch}/run/report_table").count() > 0


def test_a_termination_signal_stops_the_stream():
    class Stream:
        """Stands in for a stream that never ends by itself."""
        stopped = False

        def awaitTermination(self, timeout):
            os.kill(os.getpid(), signal.SIGTERM)
            return False

        def stop(self):
            self.stopped = True

    stream = Stream()
    cli.wait_for_end(stream)
    assert stream.stopped
