"""Cumulative values on a regular time grid (reporting periods, days, hours).

A series changes only in buckets that hold observations. Instead of building
the full grid and joining it to the data, each non-empty bucket is
aggregated once (map-side combined), a running value is computed over those
sparse buckets, and each bucket then expands (``sequence`` + ``explode``) over
the grid points until the next non-empty bucket. A series' window holds at
most one row per bucket of its process's life, however many observations
fall in it, so a hot series does not grow the window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetry_frames.functions.timefmt import MICROS_PER_DAY, bucket_end, bucket_index, floor_div

SERIES = ("emitter_id", "raw_name", "kind")


def bucket_aggregates(obs: DataFrame, step_micros: int) -> DataFrame:
    """Per ``(instrument, bucket k)``: sum, latest ``(ts, seq, value)``, and the bucket's row count.

    Partial results of the same bucket (from several batches) merge with
    :func:`merge_buckets`, so this is also the state of the streaming version.
    """
    return obs.withColumn("k", bucket_index("ts", step_micros)).groupBy(*SERIES, "k").agg(
        F.sum("value").alias("s"),
        F.max_by(F.struct("ts", "seq", "value"), F.struct("ts", "seq")).alias("latest"),
    )


def merge_buckets(parts: DataFrame) -> DataFrame:
    """Merge partial bucket aggregates of the same ``(instrument, k)``."""
    return parts.groupBy(*SERIES, "k").agg(
        F.sum("s").alias("s"),
        F.max_by("latest", F.struct(F.col("latest.ts"), F.col("latest.seq"))).alias("latest"),
    )


def value_stretches(buckets: DataFrame, kinds=("counter", "meter", "gauge"), start: DataFrame | None = None) -> DataFrame:
    """Stretches of grid points (``first`` to ``last``) with one ``value``, from merged buckets: each instrument from its first bucket to its emitter's last.

    ``buckets`` holds every kind, so the emitter's last bucket counts all of them.
    Counters and meters carry the running sum, gauges the latest value. With
    ``start`` (``emitter_id, raw_name, kind, _from``), only grid points from
    ``_from`` on are covered: running values still use the whole history, but
    nothing before the first point that can have changed is given.
    """
    last = buckets.groupBy("emitter_id").agg(F.max("k").alias("_last_k"))
    rows = buckets.filter(F.col("kind").isin(*kinds))
    w = Window.partitionBy(*SERIES).orderBy("k")
    running = rows.withColumn(
        "value",
        F.when(F.col("kind") == "gauge", F.col("latest.value"))
        .otherwise(F.sum("s").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))),
    ).withColumn("_next_k", F.lead("k").over(w))
    spread = running.join(last, "emitter_id").withColumn(
        "last", F.coalesce(F.col("_next_k") - 1, F.col("_last_k")))
    first = F.col("k")
    if start is not None:
        spread = spread.join(start, list(SERIES)).filter(F.col("last") >= F.col("_from"))
        first = F.greatest(F.col("k"), F.col("_from"))
    return spread.select(*SERIES, first.alias("first"), "last", "value")


def expand_stretches(stretches: DataFrame, step_micros: int) -> DataFrame:
    """One row per grid point of every stretch."""
    out = stretches.select(*SERIES, F.explode(F.sequence("first", "last")).alias("k"), "value")
    return out.select(*SERIES, "k", bucket_end("k", step_micros).alias("snapshot_ts"), "value")


def cumulative_on_grid(obs: DataFrame, step_micros: int, kinds=("counter", "meter", "gauge")) -> DataFrame:
    """Value of each instrument at the end of every bucket from its first to its emitter's last.

    Counters and meters: sum of values with ``ts`` before the bucket end.
    Gauges: value of the latest such row (greatest ``ts``, then ``seq``).
    """
    grid = expand_stretches(value_stretches(bucket_aggregates(obs, step_micros), kinds), step_micros)
    return grid.drop("k")


def periodic_snapshots(obs: DataFrame, period_micros: int = 10_000_000) -> DataFrame:
    """Every counter, meter and gauge at the end of every reporting period of its process's life."""
    return cumulative_on_grid(obs, period_micros)


def daily_counter_snapshots(obs: DataFrame) -> DataFrame:
    """Cumulative value of every counter at the end of each UTC day of its process's life."""
    out = cumulative_on_grid(obs, MICROS_PER_DAY, kinds=("counter",))
    return out.select("emitter_id", "raw_name", F.col("snapshot_ts").alias("day_end"), "value")


HOUR_MICROS = 3_600 * 1_000_000


def latest_dump_by_hour(dumps: DataFrame) -> DataFrame:
    """For each emitter and whole UTC hour of its dumping life, the dump a report then would use.

    Hours run from the first boundary at or after the earliest dump to the
    latest dump. Each dump covers the boundaries up to the next dump, so the
    output is produced by expanding dump rows, with no join to an hour grid.
    """
    per_dump = dumps.groupBy("emitter_id", "snapshot_ts").agg(F.count(F.lit(1)).alias("n_values"))
    w = Window.partitionBy("emitter_id").orderBy("snapshot_ts")
    us = F.unix_micros("snapshot_ts")
    first_boundary = floor_div(us + F.lit(HOUR_MICROS - 1), HOUR_MICROS)
    nxt = F.lead(us).over(w)
    last_boundary = F.when(nxt.isNull(), floor_div(us, HOUR_MICROS)).otherwise(floor_div(nxt - 1, HOUR_MICROS))
    spans = per_dump.select("emitter_id", "snapshot_ts", "n_values",
                            first_boundary.alias("_from"), last_boundary.alias("_to"))
    spans = spans.filter(F.col("_from") <= F.col("_to"))
    out = spans.select("emitter_id", "snapshot_ts", "n_values",
                       F.explode(F.sequence("_from", "_to")).alias("_h"))
    return out.select("emitter_id", F.timestamp_micros(F.col("_h") * F.lit(HOUR_MICROS)).alias("at"),
                      F.col("snapshot_ts").alias("dump_ts"), "n_values")


def snapshots(obs: DataFrame, period: str | int | float = "10 seconds") -> DataFrame:
    """Periodic snapshots with the period given as text (``'10 seconds'``) or seconds.

    The period is checked before any job starts: under one second is an error.
    """
    from telemetry_frames.functions.timefmt import period_micros

    return periodic_snapshots(obs, period_micros(period))
