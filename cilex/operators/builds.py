"""Builds and their outcomes: stability of jobs, suspect hosts, load, and new failure lines.

A build is a (job name, build number).  Its result is the smallest non-empty
one among its records; it failed unless that is exactly ``SUCCESS``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cilex.session import stored
from cilex.sources import topic as TS

SUCCESS = "SUCCESS"
# Builds of a job are put in order within ranges of this many build numbers, so
# a job with very many builds is spread over many tasks.
BUILD_RANGE = 1024
_HOUR = 3_600_000_000
_MINUTE = 60_000_000


def _result(column: str = "result") -> Column:
    return F.min(F.when(F.col(column) != "", F.col(column)))


def build_hosts(topic: DataFrame, hits: DataFrame) -> DataFrame:
    """Every (job, build, host) that a topic message or an index hit names, with its result.

    ``job_name, build, host, result``; ``host`` is null for records that name none,
    ``result`` where none of its records has one.  Records without artifacts count.
    """
    columns = ("job_name", "build", "host", "result")
    job = F.col("source.ci_job")
    records = (TS.decode_records(topic, keep=(), host=True).select(*columns)
               .union(hits.select(job["name"], job["build"], F.col("source.host"), job["result"])))
    named = records.where(F.col("job_name").isNotNull() & F.col("build").isNotNull())
    host = F.when(F.col("host") != "", F.col("host")).alias("host")
    return named.groupBy("job_name", "build", host).agg(_result().alias("result"))


def build_results(hosts: DataFrame) -> DataFrame:
    """One row per build that has a result: ``job_name, build, result, failed``."""
    return (hosts.groupBy("job_name", "build").agg(_result().alias("result"))
            .where(F.col("result").isNotNull())
            .withColumn("failed", F.col("result") != SUCCESS))


def job_stability(results: DataFrame) -> DataFrame:
    """Per job: how often its builds fail, how often the outcome flips, and since when it fails.

    Ranges of build numbers are summed up first (their first and last outcome,
    the flips inside, the failures since their last success); a job's few
    ranges are then joined in order, counting the flips between them.
    """
    whole = Window.partitionBy("job_name", "range")
    ordered = whole.orderBy("build")
    in_range = results.withColumn("range", F.floor(F.col("build") / BUILD_RANGE)).select(
        "*", F.coalesce((F.lag("failed").over(ordered) != F.col("failed")).cast("int"), F.lit(0)).alias("flip"),
        F.max(F.when(~F.col("failed"), F.col("build"))).over(whole).alias("last_good"))
    unbroken = F.col("last_good").isNull() | (F.col("build") > F.col("last_good"))
    ranges = in_range.groupBy("job_name", "range").agg(
        F.count(F.lit(1)).alias("builds"), F.count_if("failed").alias("failed"), F.sum("flip").alias("flips"),
        F.min(F.struct("build", "failed"))["failed"].alias("first_failed"),
        F.max(F.struct("build", "result", "failed")).alias("last"),
        F.min(F.when(unbroken, F.col("build"))).alias("since"),
        F.max("last_good").alias("last_good"))
    of_job = Window.partitionBy("job_name")
    border = F.lag("last.failed").over(of_job.orderBy("range")) != F.col("first_failed")
    joined = ranges.select(
        "*", F.coalesce(border.cast("int"), F.lit(0)).alias("border"),
        F.max(F.when(F.col("last_good").isNotNull(), F.col("range"))).over(of_job).alias("good_range"))
    current = F.col("good_range").isNull() | (F.col("range") >= F.col("good_range"))
    return (joined.groupBy("job_name").agg(
        F.sum("builds").alias("builds"), F.sum("failed").alias("failed"),
        F.sum(F.col("flips") + F.col("border")).alias("flips"), F.max("last").alias("last"),
        F.min(F.when(current, F.col("since"))).alias("failing_since"))
        .select("job_name", "builds", "failed", (F.col("failed") / F.col("builds")).alias("failure_rate"),
                "flips", F.col("last.build").alias("last_build"), F.col("last.result").alias("last_result"),
                "failing_since"))


def suspect_hosts(hosts: DataFrame) -> DataFrame:
    """Per host: its failed builds against the number that the jobs it ran lead one to expect.

    ``hosts`` is the table of :func:`build_hosts`.  Builds are counted per
    (host, job) before the jobs' failure rates come in.
    """
    hosts = stored(hosts, "build-hosts")
    results = stored(build_results(hosts), "build-results")
    rates = results.groupBy("job_name").agg(F.avg(F.col("failed").cast("int")).alias("rate"))
    ran = hosts.where(F.col("host").isNotNull()).select("host", "job_name", "build")
    per_job = (ran.join(results, ["job_name", "build"]).groupBy("host", "job_name")
               .agg(F.count(F.lit(1)).alias("builds"), F.count_if("failed").alias("failed")))
    totals = per_job.join(rates, "job_name").groupBy("host").agg(
        F.sum("builds").alias("builds"), F.sum("failed").alias("failed"),
        F.sum(F.col("builds") * F.col("rate")).alias("expected"))
    return totals.withColumn("ratio", F.try_divide("failed", "expected"))


def new_failure_lines(lines: DataFrame) -> DataFrame:
    """Per failed build, the lines that no successful build of its job ever wrote.

    ``lines`` are clean lines with ``job_name, build, result``.  Lines are
    compared with every run of digits as '#' and without spaces at the ends.
    They are counted per build before any join, and joined by job and line, so
    a large job is spread by its lines.
    """
    pattern = F.trim(F.regexp_replace("cleaned_message", "[0-9]+", "#"))
    counted = stored(
        lines.where(F.col("job_name").isNotNull() & F.col("build").isNotNull())
        .groupBy("job_name", "build", pattern.alias("line"))
        .agg(F.count(F.lit(1)).alias("occurrences"), F.min(F.struct("partition", "offset")).alias("first"),
             _result().alias("result")), "build-lines")
    builds = counted.groupBy("job_name", "build").agg(
        F.coalesce(_result() == SUCCESS, F.lit(False)).alias("succeeded"))
    jobs = builds.groupBy("job_name").agg(F.count_if("succeeded").alias("successful_builds"))
    good = builds.where("succeeded").select("job_name", "build")
    failed = builds.where("NOT succeeded").join(jobs, "job_name").drop("succeeded")
    usual = counted.join(good, ["job_name", "build"], "left_semi").select("job_name", "line").distinct()
    return (counted.drop("result").join(failed, ["job_name", "build"])
            .join(usual, ["job_name", "line"], "left_anti")
            .select("job_name", "build", "line", "occurrences", F.col("first.partition").alias("first_partition"),
                    F.col("first.offset").alias("first_offset"), "successful_builds"))


def peak_running_builds(hits: DataFrame) -> DataFrame:
    """Per hour, how many builds ran and the highest number that ran at one moment.

    A build runs from its first to its last log time.  Starts and ends are
    swept within minutes; minutes are summed up into hours and hours into the
    whole, so no task orders more than one minute of events.
    """
    job, at = F.col("source.ci_job"), F.unix_micros("source.logged_at")
    runs = (hits.select(job["name"].alias("name"), job["build"].alias("build"), at.alias("t"))
            .where("name IS NOT NULL AND build IS NOT NULL AND t IS NOT NULL")
            .groupBy("name", "build").agg(F.min("t").alias("start"), F.max("t").alias("end")))
    # A build still runs at its last moment and is gone one microsecond later.
    events = (runs.select(F.explode(F.array(
        F.struct(F.col("start").alias("t"), F.lit(1).alias("up"), F.lit(0).alias("down")),
        F.struct((F.col("end") + 1).alias("t"), F.lit(0).alias("up"), F.lit(1).alias("down")))).alias("e"))
        .groupBy("e.t").agg(F.sum("e.up").alias("up"), F.sum("e.down").alias("down"))
        .select("*", (F.col("t") - F.pmod("t", F.lit(_HOUR))).alias("hour"),
                (F.col("t") - F.pmod("t", F.lit(_MINUTE))).alias("minute")))
    change, on_hour = F.col("up") - F.col("down"), F.col("t") == F.col("hour")
    swept = events.withColumn("running", F.sum(change).over(Window.partitionBy("hour", "minute").orderBy("t")))
    minutes = swept.groupBy("hour", "minute").agg(
        F.sum(change).alias("net"), F.sum("up").alias("started"),
        F.max(F.struct("running", (-F.col("t")).alias("t"))).alias("peak"),
        F.sum(F.when(on_hour, change).otherwise(0)).alias("at_start"),
        F.sum(F.when(on_hour, F.col("down")).otherwise(0)).alias("gone"))
    earlier = Window.partitionBy("hour").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("net").over(earlier), F.lit(0))
    hours = (minutes.withColumn("peak", F.struct((before + F.col("peak.running")).alias("running"), "peak.t"))
             .groupBy("hour").agg(F.sum("net").alias("net"), F.sum("started").alias("started"),
                                  F.max("peak").alias("peak"), F.sum("at_start").alias("at_start"),
                                  F.sum("gone").alias("gone")))
    # One row per hour with an event is left: their running total is a small window.
    in_order = Window.orderBy("hour")
    carried = hours.select(
        "*", F.coalesce(F.sum("net").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("carry"),
        F.lead("hour").over(in_order).alias("next"))
    start = F.struct(F.col("at_start").alias("running"), (-F.col("hour")).alias("t"))
    peak = F.greatest("peak", start)
    busy = carried.select(
        "hour", (F.col("carry") - F.col("gone") + F.col("started")).alias("builds"),
        (F.col("carry") + peak["running"]).alias("peak"), (-peak["t"]).alias("peak_at"))
    left = F.col("carry") + F.col("net")
    quiet = (carried.where((left > 0) & (F.col("next") > F.col("hour") + _HOUR))
             .select(F.explode(F.sequence(F.col("hour") + _HOUR, F.col("next") - _HOUR, F.lit(_HOUR))).alias("hour"),
                     left.alias("builds"))
             .select("hour", "builds", F.col("builds").alias("peak"), F.col("hour").alias("peak_at")))
    return (busy.where("builds > 0").union(quiet)
            .select(F.timestamp_micros("hour").alias("hour"), "builds", "peak",
                    F.timestamp_micros("peak_at").alias("peak_at")))
