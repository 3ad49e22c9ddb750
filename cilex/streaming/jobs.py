"""Streaming jobs over the log topic.

Each job reads the topic as a stream, records its progress in a checkpoint
folder, and writes every micro-batch into a ``batch_id=N`` partition of its
output table with dynamic partition overwrite.  A batch replayed after a
failure or restart therefore rewrites the same partition instead of adding
rows: the output is exactly-once whatever the batch sizes and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cilex import schema as S
from cilex.operators import corpus as C
from cilex.operators import model as M
from cilex.operators import records as R
from cilex.operators import report as RP
from cilex.sources import topic as TS

BATCH_COL = "batch_id"


def read_topic_stream(spark: SparkSession, servers: str, topic: str,
                      starting_offsets: str = "earliest",
                      max_offsets_per_trigger: int | None = None) -> DataFrame:
    """The Kafka topic as a stream from the earliest offset.

    ``minPartitions`` lets the source split large topic partitions into
    several offset ranges, so a topic with few partitions still keeps every
    task slot busy without a shuffle.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets)
              .option("minPartitions", str(spark.sparkContext.defaultParallelism))
              .option("failOnDataLoss", "true"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load()


def _is_folder(spark: SparkSession, path: str) -> bool:
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(location).isDirectory()


def read_topic_files(spark: SparkSession, path: str, glob: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet copies of the topic (Kafka columns) as a stream: one file, or a folder in which files arrive."""
    reader = spark.readStream.schema(S.TOPIC)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if not _is_folder(spark, path):
        # A stream watches folders; a single file is picked out of its own.
        path, _, name = path.rpartition("/")
        reader = reader.option("pathGlobFilter", name)
    return reader.parquet(path)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch as partition ``batch_id`` (replays overwrite it)."""
    (df.withColumn(BATCH_COL, F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH_COL).parquet(path))


# Columns of the output tables, also when no batch had rows to write.
LINES = "partition int, offset long, artifact_url string, result string, cleaned_message string"
REPORT = "id long, artifact_url string, Keywords string, Result map<string,string>"
COUNTS = "word string, artifact_url string, count long"


def _read_batches(spark: SparkSession, path: str, columns: str) -> DataFrame:
    """All batches of an output table; empty if nothing was written."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], f"{columns}, {BATCH_COL} long")
    return spark.read.schema(f"{columns}, {BATCH_COL} long").parquet(path)


# Offsets in a row that one task counts words of: they often belong to one artifact.
NEIGHBOURING_OFFSETS = 256


def _spread(batch: DataFrame, together: int = 1) -> DataFrame:
    """What a batch's records are decoded from, dealt evenly to several tasks a core.

    A source can hand out much of a batch as one piece, such as a large topic file;
    each later step over the batch would read that piece in a single task.  Ranges of
    ``together`` offsets stay whole.
    """
    spark = batch.sparkSession
    tasks = max(4 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return batch.select("partition", "offset", "value").repartition(
        tasks, "partition", F.floor(F.col("offset") / F.lit(together)))


def _start(df: DataFrame, handler, checkpoint: str, trigger: dict | None,
           output_mode: str = "append") -> StreamingQuery:
    trigger = trigger or {"availableNow": True}
    return (df.writeStream.outputMode(output_mode).foreachBatch(handler)
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())


def stream_corpus(stream: DataFrame, lines_path: str, rejects_path: str, checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Append decoded, cleaned, non-blank, non-xunit log lines to a lines table.

    Rejected records go to ``rejects_path`` with their reason.  The lines
    table is what training reads; it keeps whole artifacts however the topic
    was cut into batches.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = _spread(batch).persist()
        decoded = TS.decode_records(batch, keep=("partition", "offset", "value"))
        flat = R.exclude_artifacts(R.flatten_logs(decoded))
        lines = C.clean_log_lines(flat, keep=("result",)).select(
            "partition", "offset", "artifact_url", "result", "cleaned_message")
        rejects = (decoded.where(F.col("status") != S.STATUS_OK)
                   .select("partition", "offset", F.col("status").alias("reason"),
                           F.col("value").cast("string").alias("raw")))
        write_batch(lines, lines_path, batch_id)
        write_batch(rejects, rejects_path, batch_id)
        batch.unpersist()

    return _start(stream, handle, checkpoint, trigger)


def read_lines_table(spark: SparkSession, lines_path: str) -> DataFrame:
    """The lines table written by :func:`stream_corpus` (without the batch column)."""
    return _read_batches(spark, lines_path, LINES).drop(BATCH_COL)


def stream_report(stream: DataFrame, versions: DataFrame, model_date, stop_words: list[str],
                  out_path: str, checkpoint: str, k: int = 10,
                  trigger: dict | None = None) -> StreamingQuery:
    """Report each micro-batch alone against one model version loaded once.

    Ids restart at 1 in every batch; rows carry ``batch_id``.  An artifact
    spanning batches is one document per batch.
    """
    vectors = M.load_model_version(versions, model_date).persist()

    def handle(batch: DataFrame, batch_id: int) -> None:
        # The report stores its word counts in one pass over the batch, so the batch isn't kept.
        lines = C.corpus_lines(_spread(batch, NEIGHBOURING_OFFSETS), stop_words)
        report = RP.generate_report(lines, vectors, k).report
        write_batch(report, out_path, batch_id)

    return _start(stream, handle, checkpoint, trigger)


def read_report_table(spark: SparkSession, out_path: str) -> DataFrame:
    return _read_batches(spark, out_path, REPORT).select(
        BATCH_COL, "id", "artifact_url", "Keywords", "Result")


def stream_vocabulary(stream: DataFrame, stop_words: list[str], out_path: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Running token counts per (word, artifact) kept as streaming state.

    Tokens never cross line boundaries, so counting line by line equals
    counting whole artifacts.  Each batch emits the updated counts; the
    latest count of every (word, artifact) is its total so far.
    """
    lines = C.corpus_lines(stream, stop_words)
    counts = (C.token_occurrences(lines).groupBy("word", "artifact_url")
              .agg(F.count(F.lit(1)).alias("count")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out_path, batch_id)

    return _start(counts, handle, checkpoint, trigger, output_mode="update")


def vocabulary_from_updates(spark: SparkSession, out_path: str) -> DataFrame:
    """Final ``word, occurrences, artifacts`` from the per-batch count updates."""
    updates = _read_batches(spark, out_path, COUNTS)
    latest = updates.groupBy("word", "artifact_url").agg(
        F.max_by("count", BATCH_COL).alias("count"))
    return latest.groupBy("word").agg(F.sum("count").cast("long").alias("occurrences"),
                                      F.count(F.lit(1)).alias("artifacts"))
