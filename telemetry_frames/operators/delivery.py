"""How well reports reach the gateway, from the log of push attempts.

Attempts that share ``(emitter_id, report_at)`` carry one report. An attempt succeeds
with a status from 200 to 299; any other, or none, is a failure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetry_frames.functions.labels import labels_text
from telemetry_frames.functions.timefmt import seconds_between

SUCCEEDED = "status BETWEEN 200 AND 299"


def utc_day(time: str | Column) -> Column:
    """UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / 86_400_000_000).cast("int"))


def pushed_reports(push_log: DataFrame) -> DataFrame:
    """One row per report: its attempts, its failures and when it was first delivered (null if lost)."""
    return push_log.groupBy("emitter_id", "report_at").agg(
        F.count(F.lit(1)).alias("n_attempts"), F.count(F.when(F.expr(SUCCEEDED), 1)).alias("n_succeeded"),
        F.min(F.when(F.expr(SUCCEEDED), F.col("sent_at"))).alias("delivered_at"))


def push_delivery(push_log: DataFrame, jobs: DataFrame) -> DataFrame:
    """Per job and UTC day of the report: reports, attempts, failures, retried and lost reports, longest delay.

    Reports are summed up per process and day before they meet ``jobs`` (``emitter_id, job``).
    """
    counts = ["n_reports", "n_attempts", "n_failed_attempts", "n_retried", "n_lost"]
    daily = (pushed_reports(push_log).groupBy("emitter_id", utc_day("report_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_reports"), F.sum("n_attempts").alias("n_attempts"),
        F.sum(F.col("n_attempts") - F.col("n_succeeded")).alias("n_failed_attempts"),
        F.count(F.when(F.col("n_attempts") > 1, 1)).alias("n_retried"),
        F.count(F.when(F.col("delivered_at").isNull(), 1)).alias("n_lost"),
        F.max(seconds_between("delivered_at", "report_at")).alias("max_delay_s")))
    return (daily.join(jobs.select("emitter_id", "job"), "emitter_id", "left")
            .groupBy(F.coalesce("job", F.lit("unknown")).alias("job"), "day")
            .agg(*[F.sum(c).alias(c) for c in counts], F.max("max_delay_s").alias("max_delay_s")))


def push_outages(push_log: DataFrame) -> DataFrame:
    """Every longest run of consecutive lost reports of a process, with the delivered reports around it.

    Lost reports of one run have the same delivered report before them. It is looked up within the
    report's day first and then among the process's days, so no task holds a process's whole history.
    """
    reports = pushed_reports(push_log).select(
        "emitter_id", "report_at", utc_day("report_at").alias("_day"),
        F.when(F.col("delivered_at").isNotNull(), F.col("report_at")).alias("_good"))

    def before(keys: list[str], order: Column):
        return Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)

    day, own = ["emitter_id", "_day"], ["emitter_id"]
    days = reports.groupBy(*day).agg(F.min("_good").alias("_first"), F.max("_good").alias("_last")).select(
        *day, F.max("_last").over(before(own, F.col("_day").asc())).alias("_earlier"),
        F.min("_first").over(before(own, F.col("_day").desc())).alias("_later"))
    lost = reports.select(
        "*", F.max("_good").over(before(day, F.col("report_at").asc())).alias("_previous"),
        F.min("_good").over(before(day, F.col("report_at").desc())).alias("_next")).filter(F.col("_good").isNull())
    return (lost.join(days, day)
            .groupBy("emitter_id", F.coalesce("_previous", "_earlier").alias("last_good_at"),
                     F.coalesce("_next", "_later").alias("recovered_at"))
            .agg(F.min("report_at").alias("first_lost_at"), F.max("report_at").alias("last_lost_at"),
                 F.count(F.lit(1)).alias("n_lost"))
            .select("emitter_id", "first_lost_at", "last_lost_at", "n_lost", "last_good_at", "recovered_at"))


def gateway_growth(push_log: DataFrame, published: DataFrame, addresses: DataFrame) -> DataFrame:
    """Per UTC day: push groups the gateway holds, groups first written that day, and groups written that day.

    A group is written by every successful push of a process with that address and at the ``pushed_at`` of each of
    its series. Days without writes are included.
    """
    group = ["job", "group_key"]
    pushed = push_log.filter(SUCCEEDED).select("emitter_id", utc_day("sent_at").alias("day")).distinct().join(
        addresses.select("emitter_id", "job", labels_text("group_key").alias("group_key")), "emitter_id")
    writes = pushed.select(*group, "day").unionByName(published.select(*group, utc_day("pushed_at").alias("day"))).distinct()
    firsts = writes.groupBy(*group).agg(F.min("day").alias("_first"))
    per_day = writes.join(firsts, group).groupBy("day").agg(
        F.count(F.when(F.col("day") == F.col("_first"), 1)).alias("n_new"), F.count(F.lit(1)).alias("n_written"))
    days = per_day.agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    filled = days.join(per_day, "day", "left").fillna(0, ["n_new", "n_written"])
    # One row per day is left, so a single task can keep the running total.
    total = F.sum("n_new").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return filled.select("day", total.alias("n_groups"), "n_new", "n_written")
