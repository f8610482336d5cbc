"""Comparing the runs of one application."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetry_frames.operators.identity import expanded_namespace, role
from telemetry_frames.operators.instruments import NANOS_PER_SECOND
from telemetry_frames.operators.quantiles import exact_quantiles
from telemetry_frames.storage import materialize


def _without_prefix(name: Column, prefix: Column) -> Column:
    """``name`` without a leading ``<prefix>.``, if it has one."""
    return F.when(F.startswith(name, F.concat(prefix, F.lit("."))), F.substr(name, F.length(prefix) + 2)).otherwise(name)


def run_metrics(rows: DataFrame, emitters: DataFrame) -> DataFrame:
    """``rows`` (``emitter_id``, ``raw_name``, …) of processes in a run, with ``app_id``, ``app_name`` and ``metric``.

    A run is an ``(app_id, app_name)`` pair. Names lose the process's own prefix (namespace or application id, then
    executor id), so the same metric of all processes has one name.
    """
    prefix = F.coalesce(F.nullif(expanded_namespace(), F.lit("")), F.col("app_id"))
    processes = emitters.where(F.col("app_id").isNotNull()).select("emitter_id", "app_id", "app_name", "executor_id", prefix.alias("_prefix"))
    metric = _without_prefix(_without_prefix(F.col("raw_name"), F.col("_prefix")), F.col("executor_id"))
    return rows.join(processes, "emitter_id").withColumn("metric", metric).drop("executor_id", "_prefix")


def compare_executors(timers: DataFrame, emitters: DataFrame) -> DataFrame:
    """Times of every executor beside those of all executors of its run, slowest median first (``position`` 1).

    ``timers`` are timer observations. Both quantiles are exact and in seconds. Repeated durations are counted first, and
    the run's quantiles start from these counts.
    """
    executors = emitters.where(role() == "executor")
    named = run_metrics(timers.select("emitter_id", "raw_name", (F.col("value") / F.lit(NANOS_PER_SECOND)).alias("value")), executors)
    run, quantiles = ["app_id", "app_name", "metric"], [("0.5", "p50"), ("0.95", "p95")]
    # Quantiles join on their keys, so a missing application name stands as an empty one beside a flag.
    named = named.withColumn("_named", F.col("app_name").isNotNull()).fillna("", ["app_name"])
    run = [*run, "_named"]
    counts = materialize(named.groupBy("emitter_id", *run, "value").agg(F.count(F.lit(1)).alias("n")))
    own = exact_quantiles(counts, ["emitter_id", *run], "value", quantiles, weight="n")
    whole = exact_quantiles(counts, run, "value", quantiles, weight="n").withColumnsRenamed({x: f"run_{x}" for x in ("count", "p50", "p95")})
    place = F.row_number().over(Window.partitionBy(*run).orderBy(F.desc("p50"), "emitter_id"))
    return own.join(whole, run).select("app_id", F.when(F.col("_named"), F.col("app_name")).alias("app_name"), "emitter_id", "metric", "count", "p50", "p95",
                                       "run_count", "run_p50", "run_p95", place.cast("long").alias("position"))


def compare_runs(counters: DataFrame, emitters: DataFrame) -> DataFrame:
    """Total of every counter over all processes of a run, beside that of the application's previous run.

    ``counters`` has one row per process and raw name (``value``). Runs and metrics are those of :func:`run_metrics`.
    """
    known = emitters.filter(F.col("app_id").isNotNull())
    totals = run_metrics(counters, known).groupBy("app_id", "app_name", "metric").agg(F.sum("value").alias("total"))
    order = Window.partitionBy("app_name").orderBy("_started", "app_id")
    runs = (known.filter(F.col("app_name").isNotNull()).groupBy("app_id", "app_name").agg(F.min("started_at").alias("_started"))
            .select("app_id", "app_name", F.lag("app_id").over(order).alias("previous_app_id")))
    previous = totals.select(F.col("app_id").alias("previous_app_id"), "app_name", "metric",
                             F.col("total").alias("previous_total"))
    return (totals.join(runs, ["app_id", "app_name"], "left")
            .join(previous, ["previous_app_id", "app_name", "metric"], "left")
            .select("app_id", "app_name", "metric", "total", "previous_app_id", "previous_total"))
