"""Scheduled reports on a stream: every process reports on its own period, with observations counted by their time."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_frames import storage
from telemetry_frames.operators.schedule import INSTRUMENT, report_slots, scheduled_reports, slot_updates
from telemetry_frames.streaming.ingest import store_batch
from telemetry_frames.streaming.state import CompactedLog


def merge_updates(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*INSTRUMENT, "slot").agg(F.sum("n").alias("n"))


class ScheduleStream:
    """State are the ingested observations and their counts per instrument and period.

    ``schedule`` (``emitter_id``, ``started_at``, ``period_ms``) holds the processes with valid settings and stays the same for the stream's life.
    """

    def __init__(self, state_dir: str, schedule: DataFrame, compact_every: int = 20):
        # Joined to every observation, which needn't be shuffled for it.
        self.schedule = storage.broadcast_if_small(schedule)
        self.clean, self.quarantine = f"{state_dir}/observations", f"{state_dir}/quarantine"
        self.updates = CompactedLog(f"{state_dir}/updates", merge_updates, compact_every)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        new = store_batch(batch, batch_id, self.clean, self.quarantine)
        if new is not None:
            self.updates.append(slot_updates(report_slots(new, self.schedule)), batch_id)
            self.updates.maybe_compact(batch.sparkSession, batch_id)

    def result(self, spark: SparkSession, collector_log: DataFrame, until: datetime) -> DataFrame:
        """All reports due up to ``until``, from what has arrived."""
        updates = self.updates.read(spark)
        if updates is None:
            updates = spark.createDataFrame([], "emitter_id long, raw_name string, kind string, slot long, n long")
        return scheduled_reports(updates, collector_log, self.schedule, until)

    def start(self, observations: DataFrame, checkpoint: str, trigger: dict | None = None):
        writer = observations.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        return writer.trigger(**(trigger or {"availableNow": True})).start()
