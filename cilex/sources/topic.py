"""The log topic: bounded reads, decoding, offsets and delivery checks.

A topic DataFrame has the columns a Kafka source returns
(``key, value, topic, partition, offset, timestamp, timestampType``), whether
it comes from ``spark.read.format("kafka")`` or from a Parquet copy of it.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cilex import schema as S

_ORDER = ("partition", "offset")


def read_topic(spark: SparkSession, servers: str, topic: str,
               starting_offsets: str = "earliest", ending_offsets: str = "latest",
               options: dict[str, str] | None = None) -> DataFrame:
    """Bounded batch read of a Kafka topic from the earliest to the latest offset.

    Offsets are fixed when the query starts, so the batch is a consistent
    snapshot.  ``minPartitions`` splits large topic partitions into several
    offset ranges so every task slot gets work without a shuffle.
    """
    reader = (spark.read.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets)
              .option("endingOffsets", ending_offsets)
              .option("minPartitions", str(spark.sparkContext.defaultParallelism))
              .option("failOnDataLoss", "true"))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


_PARSE_OPTIONS = {"columnNameOfCorruptRecord": "_corrupt", "mode": "PERMISSIVE",
                  "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_PARSE_SCHEMA = T.StructType(S.RECORD.fields + [T.StructField("_corrupt", T.StringType())])
# Reads no member that records have, so it flags malformed text and no unexpected types.
_SYNTAX_SCHEMA = T.StructType([T.StructField("_none", T.StringType()), T.StructField("_corrupt", T.StringType())])


def _is_object(value: Column, parsed: Column) -> Column:
    """Whether ``value`` is one JSON object and nothing else.

    The parser stops after the first value, so what follows it only shows when
    the whole is read as the one element of an array, and as the first of two.
    """
    def elements(tail: str) -> Column:
        return F.json_array_length(F.concat(F.lit("["), value, F.lit(tail)))

    # The corrupt column flags fields of an unexpected type too; only those
    # rows need the second parse that looks at the syntax alone.
    well_formed = parsed["_corrupt"].isNull() | F.from_json(
        value, _SYNTAX_SCHEMA, _PARSE_OPTIONS)["_corrupt"].isNull()
    return F.coalesce(value.rlike(r"^[ \t\r\n]*\{") & parsed.isNotNull() & (elements("]") == 1)
                      & (elements(",0]") == 2) & well_formed, F.lit(False))


def _member_text(value: Column, parsed: Column, name: str) -> Column:
    """A top-level member as text, numbers as they are written: the parser gives 12.50 as 12.5."""
    text = parsed[name]
    pattern = f'"{name}"' + r"[ \t\r\n]*:[ \t\r\n]*(-?[0-9][0-9.eE+-]*)"
    same = F.filter(F.regexp_extract_all(value, F.lit(pattern), F.lit(1)),
                    lambda w: w.try_cast("double") == text.try_cast("double"))
    is_text = F.schema_of_variant(F.try_variant_get(F.try_parse_json(value), f"$.{name}", "variant")) == "STRING"
    number = text.rlike(r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$") & ~F.coalesce(is_text, F.lit(False))
    return F.when(number, F.coalesce(F.try_element_at(same, F.lit(-1)), text)).otherwise(text)


def decode_records(topic: DataFrame, value: str = "value",
                   keep: tuple[str, ...] = ("partition", "offset"), host: bool = False) -> DataFrame:
    """Parse each message value as one log record with a fixed schema.

    Returns ``keep`` columns plus ``status, message, job_name, build, result,
    artifact_name, original_url``, and ``host`` on request.  ``status`` is ``malformed`` unless the value
    is one JSON object, else ``no_ci_job`` when ``ci_job`` is absent, null or
    not an object, else ``no_artifacts`` likewise for ``ci_job.artifacts``, else
    ``ok``.  Fields are null for malformed values.  A narrow transformation:
    no shuffle, one full JSON parse per row and two passes that skip through the
    value to see that nothing follows it.
    """
    text = F.col(value).cast("string")
    staged = (topic.select(*keep, text.alias("_text"))
              .select("*", F.from_json("_text", _PARSE_SCHEMA, _PARSE_OPTIONS).alias("_r"))
              .select("*", _is_object(F.col("_text"), F.col("_r")).alias("_valid")))
    r, valid = F.col("_r"), F.col("_valid")
    status = (F.when(~valid, F.lit(S.STATUS_MALFORMED))
              .when(r["ci_job"].isNull(), F.lit(S.STATUS_NO_CI_JOB))
              .when(r["ci_job"]["artifacts"].isNull(), F.lit(S.STATUS_NO_ARTIFACTS))
              .otherwise(F.lit(S.STATUS_OK)))

    def field(c: Column) -> Column:
        return F.when(valid, c)

    record = F.struct(
        status.alias("status"),
        field(_member_text(F.col("_text"), r, "message")).alias("message"),
        field(r["ci_job"]["name"]).alias("job_name"),
        field(r["ci_job"]["build"]).alias("build"),
        field(r["ci_job"]["result"]).alias("result"),
        field(r["ci_job"]["artifacts"]["name"]).alias("artifact_name"),
        field(r["ci_job"]["artifacts"]["original_url"]).alias("original_url"),
        *([field(_member_text(F.col("_text"), r, "host")).alias("host")] if host else []),
    )
    # The decoded fields are produced by a generator (one row in, one row
    # out).  Predicates on generator output cannot be pushed below it, so the
    # JSON is parsed once per message instead of once per reference in every
    # downstream filter.
    return staged.select(*keep, F.inline(F.array(record)))


def load_records(spark: SparkSession, records, partition: int = 0) -> DataFrame:
    """Records already held by the caller (JSON strings or dicts) as a topic table.

    For small inputs such as replays and tests: each record becomes one
    message of ``partition`` at consecutive offsets, ready for
    :func:`decode_records`.  Large inputs should be read with
    :func:`read_topic` or :mod:`cilex.sources.files` instead.
    """
    rows = []
    for i, r in enumerate(records):
        text = r if isinstance(r, str) or r is None else json.dumps(r)
        rows.append((None, None if text is None else text.encode("utf-8"), "records",
                     partition, i, dt.datetime(1970, 1, 1), 0))
    return spark.createDataFrame(rows, S.TOPIC)


def store_decoded(topic: DataFrame, path: str) -> DataFrame:
    """Decode every message once into ``path``, one folder per status, and read that back.

    Accepted and rejected records of a job then come from a single read of the
    topic, so both cover the same offsets however the topic grows meanwhile.
    ``raw`` holds the text of rejected messages only.  :func:`rejected_records`
    and a filter on ``status`` read just their own folders.
    """
    decoded = decode_records(topic, keep=("partition", "offset", "value"))
    raw = F.when(F.col("status") != S.STATUS_OK, F.col("value").cast("string"))
    rows = decoded.withColumn("raw", raw).drop("value")
    rows.write.partitionBy("status").parquet(path)
    return topic.sparkSession.read.schema(rows.schema).parquet(path)


def rejected_records(decoded: DataFrame) -> DataFrame:
    """The rejects among stored decoded records, as :func:`split_invalid_records` gives them."""
    return (decoded.where(F.col("status") != S.STATUS_OK)
            .select("partition", "offset", F.col("status").alias("reason"), "raw"))


def split_invalid_records(topic: DataFrame) -> DataFrame:
    """Messages that cannot become log lines, with the reason and raw text."""
    decoded = decode_records(topic, keep=("partition", "offset", "value"))
    return (decoded.where(F.col("status") != S.STATUS_OK)
            .select("partition", "offset", F.col("status").alias("reason"),
                    F.col("value").cast("string").alias("raw")))


def count_records(topic: DataFrame) -> DataFrame:
    """One row: all messages, those that decode to a log record, the rest."""
    decoded = decode_records(topic, keep=())
    return decoded.agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("status") == S.STATUS_OK, 1)).alias("accepted"),
    ).select("records", "accepted", (F.col("records") - F.col("accepted")).alias("rejected"))


def topic_offset_ranges(topic: DataFrame) -> DataFrame:
    """Per (topic, partition): offset bounds, message count and broker time span."""
    return topic.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("messages"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    )


def _contributing_partitions(topic: DataFrame, n: int, descending: bool) -> list[int]:
    """Topic partitions that hold any of the first (or last) ``n`` messages.

    One count per topic partition (a table as small as the topic's partition
    list) tells which partitions, taken in order, reach ``n`` rows.
    """
    counts = topic.groupBy("partition").agg(F.count(F.lit(1)).alias("n")).collect()
    ordered = sorted(counts, key=lambda r: r.partition, reverse=descending)
    keep, total = [], 0
    for r in ordered:
        keep.append(r.partition)
        total += r.n
        if total >= n:
            break
    return keep


def first_records(topic: DataFrame, n: int = 30000) -> DataFrame:
    """The ``n`` messages with the smallest (partition, offset), before any filter.

    Only topic partitions that can hold those rows are read (the filter
    reaches the scan), and the rest is a top-k (``TakeOrderedAndProject``):
    each task keeps only its own best ``n`` rows.
    """
    parts = _contributing_partitions(topic, n, descending=False)
    return topic.where(F.col("partition").isin(parts)).orderBy(*_ORDER).limit(n)


def last_records(topic: DataFrame, n: int = 30000) -> DataFrame:
    """The ``n`` messages with the largest (partition, offset), before any filter."""
    parts = _contributing_partitions(topic, n, descending=True)
    return (topic.where(F.col("partition").isin(parts))
            .orderBy(F.desc("partition"), F.desc("offset")).limit(n))


def duplicate_messages(topic: DataFrame) -> DataFrame:
    """(key, value) pairs delivered more than once, with where they first and last sit.

    A null key equals a null key.  One aggregation with map-side combining;
    the position columns are min/max of a packed (partition, offset) struct.
    """
    pos = F.struct("partition", "offset")
    grouped = topic.groupBy("key", "value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(pos).alias("_first"),
        F.max(pos).alias("_last"),
    )
    return (grouped.where(F.col("copies") > 1)
            .select("key", "value", "copies",
                    F.col("_first.partition").alias("first_partition"),
                    F.col("_first.offset").alias("first_offset"),
                    F.col("_last.offset").alias("last_offset")))


def infer_log_schema(topic: DataFrame, sampling_ratio: float = 0.3, seed: int = 42) -> DataFrame:
    """Infer the records' field names and types from a sample of the messages.

    A ``sampling_ratio`` sample of the values is parsed as VARIANT and the
    per-record schemas are merged by ``schema_of_variant_agg``, a distributed
    aggregate: only the merged schema reaches the driver.  Values that are
    not JSON objects are left out.  Returns one row: ``schema`` (for example
    ``OBJECT<ci_job: OBJECT<...>, host: STRING, message: STRING>``; a field
    whose values differ in type shows as ``VARIANT``) and ``records``, the
    number of sampled objects.
    """
    parsed = F.try_parse_json(F.col("value").cast("string"))
    objects = (topic.sample(fraction=sampling_ratio, seed=seed).select(parsed.alias("v"))
               .where(F.col("v").isNotNull() & F.schema_of_variant("v").startswith("OBJECT")))
    return objects.agg(F.schema_of_variant_agg("v").alias("schema"),
                       F.count(F.lit(1)).alias("records"))
