"""What an artifact's log lines show in their order: long pauses and stack traces.

Lines come from search-index hits.  They are ordered within one hour of one
artifact at a time, and the hours then exchange only what lies at their
borders, so the log of a job that runs for weeks is never sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cilex.functions import text as X
from cilex.session import stored

LINE_ORDER = ("logged_at", "seq_no", "index_name", "doc_id")


def _in_hour(*order) -> WindowSpec:
    """The lines of one artifact and hour, in log order unless told otherwise."""
    return Window.partitionBy("artifact_url", "hour").orderBy(*order, *LINE_ORDER)


def artifact_lines(hits: DataFrame) -> DataFrame:
    """The dated lines of every artifact with a URL, each hit once.

    ``artifact_url, hour, logged_at, seq_no, index_name, doc_id, message, job_name, build``.
    """
    src = F.col("source")
    url = src["ci_job"]["artifacts"]["original_url"]
    lines = hits.where(src["logged_at"].isNotNull() & url.isNotNull() & (url != "")).select(
        url.alias("artifact_url"), F.floor(F.unix_seconds(src["logged_at"]) / 3600).alias("hour"),
        src["logged_at"].alias("logged_at"), "seq_no", "index_name", "doc_id",
        src["message"].alias("message"), src["ci_job"]["name"].alias("job_name"),
        src["ci_job"]["build"].alias("build"))
    # Copies of a hit are equal in everything, so they follow each other.
    ordered = _in_hour()
    copy = ((F.lag("index_name").over(ordered) == F.col("index_name"))
            & (F.lag("doc_id").over(ordered) == F.col("doc_id")))
    return lines.withColumn("copy", F.coalesce(copy, F.lit(False))).where("NOT copy").drop("copy")


def slowest_build_steps(hits: DataFrame, k: int = 10) -> DataFrame:
    """Each artifact's ``k`` longest pauses between consecutive lines, with the lines around them.

    Every hour keeps its longest pauses and its first and last line; the pause
    across hours is the one from a last line to the first line after it.
    """
    line = F.struct("logged_at", "message")
    ordered = _in_hour()
    length = F.unix_micros("next.logged_at") - F.unix_micros("logged_at")
    timed = (artifact_lines(hits)
             .select("artifact_url", "hour", *LINE_ORDER, "message", F.lead(line).over(ordered).alias("next"),
                     (F.row_number().over(ordered) == 1).alias("is_first"))
             .withColumn("pause_us", length))
    place = F.row_number().over(_in_hour(F.desc_nulls_last("pause_us")))
    kept = (timed.withColumn("place", place)
            .where((F.col("place") <= k) | F.col("is_first") | F.col("next").isNull()))
    of_artifact = Window.partitionBy("artifact_url")
    pauses = (kept.withColumn("next", F.coalesce("next", F.lead(line).over(of_artifact.orderBy(*LINE_ORDER))))
              .where(F.col("next").isNotNull()).withColumn("pause_us", length))
    rank = F.row_number().over(of_artifact.orderBy(F.desc("pause_us"), *LINE_ORDER))
    return (pauses.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("artifact_url", "rank", F.col("logged_at").alias("paused_at"), "pause_us", "message",
                    F.col("next.message").alias("next_message")))


def recurring_stack_traces(hits: DataFrame) -> DataFrame:
    """Stack traces grouped by the code they ran through: how often, in how many builds and jobs.

    A frame is a line ``at ...)``; its line number is dropped.  Unbroken runs of
    frames are found within hours; runs that reach the border of an hour are
    then joined with those beyond it.
    """
    text = F.trim(X.clean_message("message"))
    ordered = _in_hour()
    lines = (artifact_lines(hits).withColumn("text", text).where(X.is_not_blank("text"))
             .withColumn("is_frame", F.col("text").startswith("at ") & F.col("text").endswith(")")))
    changed = F.coalesce((F.lag("is_frame").over(ordered) != F.col("is_frame")).cast("int"), F.lit(1))
    marked = lines.select(
        "*", changed.alias("changed"), F.row_number().over(ordered).alias("place"),
        F.lead("is_frame").over(ordered).isNull().alias("is_last"))
    numbered = marked.withColumn("run", F.sum("changed").over(ordered))
    frame = F.struct("place", F.regexp_replace("text", r":[0-9]+\)$", ")").alias("frame"))
    runs = numbered.groupBy("artifact_url", "hour", "run").agg(
        F.max("is_frame").alias("is_frame"), (F.min("place") == 1).alias("at_start"),
        F.max("is_last").alias("at_end"),
        F.min(F.struct("place", "logged_at", "job_name", "build")).alias("first"),
        F.sort_array(F.collect_list(F.when(F.col("is_frame"), frame)))["frame"].alias("frames"))
    # Other lines only matter where they open an hour: they end the run before it.
    runs = stored(runs.where("is_frame OR at_start"), "trace-runs")
    at_border = F.col("at_start") | F.col("at_end")
    inner = runs.where(F.col("is_frame") & ~at_border).select("frames", "first")
    by_hour = Window.partitionBy("artifact_url").orderBy("hour", "run")
    goes_on = (F.col("is_frame") & F.col("at_start")
               & F.lag(F.col("is_frame") & F.col("at_end")).over(by_hour))
    borders = (runs.where(at_border)
               .withColumn("opens", F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1))
               .withColumn("trace_no", F.sum("opens").over(by_hour)).where("is_frame"))
    joined = borders.groupBy("artifact_url", "trace_no").agg(
        F.sort_array(F.collect_list(F.struct("hour", "run", "frames"))).alias("parts"),
        F.min(F.struct("hour", "run", "first"))["first"].alias("first")).select(
        F.flatten(F.col("parts.frames")).alias("frames"), "first")
    traces = inner.union(joined).select(F.array_join("frames", "\n").alias("trace"), "first.*")
    # Counted by build, then by job, so a common trace is added up on the way.
    builds = traces.groupBy("trace", "job_name", "build").agg(
        F.count(F.lit(1)).alias("n"), F.min("logged_at").alias("first"), F.max("logged_at").alias("last"))
    jobs = builds.groupBy("trace", "job_name").agg(
        F.sum("n").alias("n"), F.min("first").alias("first"), F.max("last").alias("last"),
        F.count(F.when(F.col("job_name").isNotNull(), F.col("build"))).alias("builds"))
    return jobs.groupBy("trace").agg(
        F.sum("n").alias("occurrences"), F.sum("builds").alias("builds"), F.count("job_name").alias("jobs"),
        F.min("first").alias("first_seen"), F.max("last").alias("last_seen"))
