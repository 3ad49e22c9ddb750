"""JSON-lines log files: the file input channel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cilex.operators import ids as I
from cilex.sources import topic as TS


def read_log_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode every non-empty line of JSON-lines files with the fixed record schema.

    Returns ``line_no`` plus the columns of
    :func:`cilex.sources.topic.decode_records`.  ``line_no`` is the 1-based
    position among non-empty lines, ordered by file path, then by position in
    the file: the split's byte start plus the row's place in its task.  Line
    numbers are assigned in parallel by :func:`cilex.operators.ids.number_rows`.
    """
    text = spark.read.text(path).select(
        "value",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"))
    non_empty = text.where(F.col("value") != "")
    numbered = I.number_rows(non_empty, ["_file", "_block", "_seq"], id_col="line_no")
    return TS.decode_records(numbered, keep=("line_no",))


def write_log_files(values: DataFrame, path: str, value: str = "value") -> None:
    """Write message values as UTF-8 JSON-lines text, one value per line."""
    values.select(F.col(value).cast("string").alias("value")).write.mode("overwrite").text(path)
