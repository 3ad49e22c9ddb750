"""Job submissions: what the entry point would do with each set of arguments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUILD = "build_model"
REPORT = "generate_report"
REJECT = "reject"


def validate_run_requests(requests: DataFrame, versions: DataFrame) -> DataFrame:
    """Per submission: action, exit code, rejection reason, and model availability.

    Channel and operation names are compared exactly (case and spaces
    matter, null matches nothing).  For reports, ``model_available`` tells
    whether ``model_date`` is a real ``yyyy-MM-dd`` date with a stored version;
    the stored dates are one small row per version.
    """
    kafka = F.coalesce(F.col("input_channel") == "Kafka", F.lit(False))
    op = F.col("operation_type")
    action = (F.when(kafka & F.coalesce(op == "model_builder", F.lit(False)), F.lit(BUILD))
              .when(kafka & F.coalesce(op == "report_generator", F.lit(False)), F.lit(REPORT))
              .otherwise(F.lit(REJECT)))
    reason = (F.when(action != REJECT, F.lit(None).cast("string"))
              .when(~kafka, F.lit("unsupported_input_channel"))
              .otherwise(F.lit("missing_or_unknown_operation")))
    text = F.col("model_date")
    parsed = F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                    F.try_to_date(text, "yyyy-MM-dd"))
    dates = versions.select(F.col("model_date").alias("_d")).distinct()
    staged = requests.select("request_id", "model_date", action.alias("action"),
                             reason.alias("reason"), parsed.alias("_parsed"))
    joined = staged.join(dates, staged["_parsed"] == dates["_d"], "left")
    return joined.select(
        "request_id", "action",
        F.when(F.col("action") == REJECT, F.lit(1)).otherwise(F.lit(0)).cast("int").alias("exit_code"),
        "reason",
        F.when(F.col("action") == REPORT, F.col("_d").isNotNull())
        .otherwise(F.lit(None).cast("boolean")).alias("model_available"))
