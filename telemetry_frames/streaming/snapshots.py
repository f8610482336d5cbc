"""Periodic snapshots on a stream: every series every period, late rows included, restartable.

State: the ingested observations (for redelivery removal) and per-batch
partial bucket aggregates. For each batch, only processes that received data
are recomputed, from their merged buckets (one row per non-empty period, not
per observation), and only grid points that can have changed are written:
from the earliest period of the batch's rows for each series, and for all of
the process's series from the period after its previous last one. They are
written as stretches of periods with one value, so a quiet series costs one row and not one
per period. Readers take the last written version of each ``(series, snapshot_ts)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemetry_frames.operators.snapshots import SERIES, bucket_aggregates, expand_stretches, merge_buckets, value_stretches
from telemetry_frames.streaming.ingest import store_batch
from telemetry_frames.streaming.state import CompactedLog, append_once, read_state


def latest_stretches(out: DataFrame) -> DataFrame:
    """What holds of the stretches written by all batches, without overlaps.

    A batch writes a series from some period on to the end, so the later batches cut the earlier ones' stretches short.
    """
    later = Window.partitionBy(*SERIES).orderBy(F.col("batch_id").desc()).rangeBetween(Window.unboundedPreceding, -1)
    kept = out.withColumn("last", F.least("last", F.min("first").over(later) - 1))
    return kept.filter(F.col("first") <= F.col("last")).drop("batch_id")


def merge_bucket_state(parts: DataFrame) -> DataFrame:
    """Compacted bucket state: one row per (instrument, bucket), with the last batch that touched it."""
    return parts.groupBy(*SERIES, "k").agg(
        F.sum("s").alias("s"),
        F.max_by("latest", F.struct(F.col("latest.ts"), F.col("latest.seq"))).alias("latest"),
        F.max("batch_id").alias("batch_id"))


class SnapshotStream:
    def __init__(self, state_dir: str, period_micros: int = 10_000_000, compact_every: int = 20):
        self.period = period_micros
        self.clean = f"{state_dir}/observations"
        self.quarantine = f"{state_dir}/quarantine"
        self.buckets = CompactedLog(f"{state_dir}/buckets", merge_bucket_state, compact_every, keep_batch=True)
        self.output = f"{state_dir}/stretches"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new_clean = store_batch(batch, batch_id, self.clean, self.quarantine)
        if new_clean is None:
            return
        self.buckets.append(bucket_aggregates(new_clean, self.period), batch_id)
        new = self.buckets.of_batch(spark, batch_id)
        if new is None or new.isEmpty():
            return
        everything = self.buckets.read(spark)
        affected = new.select("emitter_id").distinct()
        mine = everything.join(affected, "emitter_id", "left_semi")
        prev_last = (mine.filter(F.col("batch_id") < batch_id).groupBy("emitter_id")
                     .agg((F.max("k") + 1).alias("_after_prev")))
        first_new = new.groupBy(*SERIES).agg(F.min("k").alias("_first_new"))
        # First grid point of each series that this batch can change: its earliest new bucket, or the
        # period after the process's previous last one (unchanged series still get the new periods).
        big = F.lit(2 ** 62)
        start = (mine.select(*SERIES).distinct().join(first_new, list(SERIES), "left")
                 .join(prev_last, "emitter_id", "left")
                 .select(*SERIES, F.least(F.coalesce("_first_new", big), F.coalesce("_after_prev", big))
                         .alias("_from")))
        append_once(value_stretches(merge_buckets(mine.drop("batch_id")), start=start), self.output, batch_id)
        self.buckets.maybe_compact(spark, batch_id)

    def result(self, spark: SparkSession) -> DataFrame | None:
        out = read_state(spark, self.output)
        return None if out is None else expand_stretches(latest_stretches(out), self.period).drop("k")

    def start(self, observations: DataFrame, checkpoint: str, trigger: dict | None = None):
        writer = observations.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        return writer.trigger(**(trigger or {"availableNow": True})).start()
