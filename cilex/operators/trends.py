"""Words that spread in the logs of failed builds from one day to the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cilex.session import stored


def _log_likelihood(a: Column, b: Column, c: Column, e: Column) -> Column:
    """How far ``a`` of ``c`` differs from ``b`` of ``e``: 2 * sum of O * ln(O / E) over the 2x2 table."""
    total, hits = (c + e).cast("double"), (a + b).cast("double")

    def cell(observed: Column, row: Column, column: Column) -> Column:
        expected = row * column / total
        return F.when(observed == 0, F.lit(0.0)).otherwise(observed * F.log(observed / expected))

    return 2 * (cell(a, c, hits) + cell(c - a, c, total - hits) + cell(b, e, hits) + cell(e - b, e, total - hits))


def surging_failure_terms(lines: DataFrame, k: int = 10) -> DataFrame:
    """Per day, the ``k`` words that spread most compared with all earlier days.

    ``lines`` are corpus lines with ``logged_at, artifact_url, result, features``.
    The lines an artifact logs on one (UTC) day form one log; logs of artifacts
    whose result is ``SUCCESS`` are left out.  Words are reduced to one row per
    log first; earlier days are running totals per word.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("logged_at") / 86400).cast("int"))
    result = F.min(F.when(F.col("result") != "", F.col("result")))
    logs = stored(lines.select("artifact_url", day.alias("day"), "result", F.explode_outer("features").alias("word"))
                  .groupBy("artifact_url", "day", "word").agg(result.alias("result")), "log-words")
    failed = (logs.groupBy("artifact_url").agg(F.min("result").alias("result"))
              .where(F.coalesce("result", F.lit("")) != "SUCCESS").select("artifact_url"))
    dated = logs.where(F.col("day").isNotNull()).join(failed, "artifact_url", "left_semi")
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (dated.groupBy("day", "artifact_url").agg(F.lit(1).alias("one"))
            .groupBy("day").agg(F.count(F.lit(1)).alias("c"))
            .withColumn("e", F.sum("c").over(so_far)).where(F.col("e") > 0))
    before = Window.partitionBy("word").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    words = (dated.where(F.col("word").isNotNull()).groupBy("day", "word").agg(F.count(F.lit(1)).alias("a"))
             .withColumn("b", F.coalesce(F.sum("a").over(before), F.lit(0).cast("long"))))
    a, b, c, e = (F.col(x) for x in "abce")
    scored = (words.join(days, "day").where(a * e > b * c)
              .withColumn("score", F.round(_log_likelihood(a, b, c, e), 6)))
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("score"), "word"))
    return (scored.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("day", "rank", "word", a.alias("logs"), b.alias("earlier_logs"), "score"))
