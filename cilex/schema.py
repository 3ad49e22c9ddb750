"""Fixed schemas of the log records and of the tables the jobs exchange."""

from pyspark.sql import types as T

ARTIFACT = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("original_url", T.StringType()),
])

CI_JOB = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("build", T.LongType()),
    T.StructField("result", T.StringType()),
    T.StructField("artifacts", ARTIFACT),
])

# One log record as producers write it.  Other members are ignored.
RECORD = T.StructType([
    T.StructField("message", T.StringType()),
    T.StructField("ci_job", CI_JOB),
    T.StructField("host", T.StringType()),
])

# The rows a Kafka batch or stream source returns.
TOPIC = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# A log hit exported from the search index.
INDEX_SOURCE = T.StructType([
    T.StructField("logged_at", T.TimestampType()),
    T.StructField("message", T.StringType()),
    T.StructField("ci_job", CI_JOB),
    T.StructField("host", T.StringType()),
])

INDEX_HIT = T.StructType([
    T.StructField("doc_id", T.StringType()),
    T.StructField("seq_no", T.LongType()),
    T.StructField("index_name", T.StringType()),
    T.StructField("indexed_at", T.TimestampType()),
    T.StructField("source", INDEX_SOURCE),
])

# A stored model version: one row per word.
MODEL_VECTORS = T.StructType([
    T.StructField("model_date", T.DateType()),
    T.StructField("word", T.StringType()),
    T.StructField("vector", T.ArrayType(T.FloatType())),
])

NEIGHBOURS = T.StructType([
    T.StructField("keyword", T.StringType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("synonym", T.StringType()),
    T.StructField("similarity", T.DoubleType()),
])

# Decoded record status values.
STATUS_OK = "ok"
STATUS_MALFORMED = "malformed"
STATUS_NO_CI_JOB = "no_ci_job"
STATUS_NO_ARTIFACTS = "no_artifacts"
