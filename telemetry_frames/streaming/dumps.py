"""The typed JMX dump table kept current while dumps arrive in any order.

Every batch adds its typed rows to a log, which is merged from time to time. Of rows with the same process, time, bean and attribute
the greatest value counts, whichever batch brought it, so the table is the one that a batch job would write
from all rows at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemetry_frames.sources.ingest import ingest_mbean_dumps
from telemetry_frames.streaming.report import dedupe_typed_dumps
from telemetry_frames.streaming.state import CompactedLog, append_once


class DumpStream:
    def __init__(self, state_dir: str, compact_every: int = 20):
        self.dumps = CompactedLog(f"{state_dir}/dumps", dedupe_typed_dumps, compact_every)
        self.quarantine = f"{state_dir}/quarantine"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        typed = ingest_mbean_dumps(batch)
        self.dumps.append(typed.clean, batch_id)
        append_once(typed.quarantine, self.quarantine, batch_id)
        self.dumps.maybe_compact(batch.sparkSession, batch_id)

    def result(self, spark: SparkSession) -> DataFrame | None:
        """The typed dump table, or None before the first batch."""
        rows = self.dumps.read(spark)
        return None if rows is None else dedupe_typed_dumps(rows)

    def start(self, mbeans: DataFrame, checkpoint: str, trigger: dict | None = None):
        writer = mbeans.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        return writer.trigger(**(trigger or {"availableNow": True})).start()
