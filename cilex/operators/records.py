"""Log records to flat log lines: flatten, classify, exclude and filter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cilex import schema as S

LINE_COLUMNS = ("partition", "offset", "original_url", "result", "message", "file_name")


def file_class(name_col) -> F.Column:
    """'XML' when the artifact name ends with '.xml' (case-sensitive), else the name."""
    name = F.coalesce(name_col, F.lit(""))
    return F.when(name.endswith(".xml"), F.lit("XML")).otherwise(name)


def flatten_logs(decoded: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Accepted records as flat lines: URL, result, message and file class.

    Null fields become ''.  Rejected records (status other than 'ok') are
    left out; :func:`cilex.sources.topic.split_invalid_records` lists them.
    """
    return (decoded.where(F.col("status") == S.STATUS_OK)
            .select(*keep,
                    F.coalesce("original_url", F.lit("")).alias("original_url"),
                    F.coalesce("result", F.lit("")).alias("result"),
                    F.coalesce("message", F.lit("")).alias("message"),
                    file_class(F.col("artifact_name")).alias("file_name")))


def exclude_artifacts(lines: DataFrame, suffix: str = "xunit.xml") -> DataFrame:
    """Drop lines whose artifact URL ends with ``suffix`` (test-result files).

    The test is on the URL, case-sensitively: 'myxunit.xml' is dropped,
    'xunit.xml?attempt=2' and '' are kept.
    """
    return lines.where(~F.col("original_url").endswith(suffix))


def failed_only(lines: DataFrame) -> DataFrame:
    """Keep lines of builds whose result is not exactly 'SUCCESS' ('' included)."""
    return lines.where(F.col("result") != F.lit("SUCCESS"))
