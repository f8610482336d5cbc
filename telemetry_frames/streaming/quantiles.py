"""Approximate histogram and timer quantiles maintained over an arriving stream.

Two chained streams. The first ingests observations exactly as the batch
rules say (earliest delivery kept, invalid rows quarantined, redeliveries in
later batches dropped against the stored table). The second reads the
ingested table as a file stream and keeps a ``percentile_approx`` sketch and
an exact count per series in the state store of its own checkpoint, so a
restart resumes without loss or double counting. Each trigger writes the
updated series (update mode) tagged with the batch id; readers take the last
version of each series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_frames.schema import QUANTILES
from telemetry_frames.streaming.ingest import STORED_CLEAN, ingest_stream
from telemetry_frames.streaming.state import append_once, latest_version, read_state

KEY = ["emitter_id", "raw_name", "kind"]
NANOS_PER_SECOND = 1e9


def quantile_aggregation(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """The streaming plan over ingested rows: keep summaries, scale timers, sketch per series."""
    valid = clean.filter(F.col("kind").isin("histogram", "timer"))
    scaled = valid.withColumn("value", F.when(F.col("kind") == "timer", F.col("value") / F.lit(NANOS_PER_SECOND))
                              .otherwise(F.col("value")))
    qs = F.array(*[F.lit(float(q)) for q, _ in QUANTILES])
    agg = scaled.groupBy(*KEY).agg(F.count(F.lit(1)).alias("count"),
                                   F.percentile_approx("value", qs, accuracy).alias("_qs"))
    return agg.select(*KEY, "count", *[F.col("_qs")[i].alias(name) for i, (_, name) in enumerate(QUANTILES)])


class QuantileStream:
    def __init__(self, state_dir: str, accuracy: int = 10_000):
        self.clean = f"{state_dir}/observations"
        self.quarantine = f"{state_dir}/quarantine"
        self.output = f"{state_dir}/quantiles"
        self.accuracy = accuracy

    def start_ingest(self, observations: DataFrame, checkpoint: str, trigger: dict | None = None):
        return ingest_stream(observations, self.clean, self.quarantine, checkpoint, trigger)

    def start_sketch(self, spark: SparkSession, checkpoint: str, trigger: dict | None = None):
        """Sketch the ingested table as it grows (start after the first ingested batch)."""
        clean = spark.readStream.schema(STORED_CLEAN).parquet(self.clean)
        plan = quantile_aggregation(clean, self.accuracy)

        def batch_fn(batch: DataFrame, batch_id: int) -> None:
            append_once(batch, self.output, batch_id)

        writer = (plan.writeStream.outputMode("update").foreachBatch(batch_fn)
                  .option("checkpointLocation", checkpoint))
        return writer.trigger(**(trigger or {"availableNow": True})).start()

    def result(self, spark: SparkSession) -> DataFrame | None:
        out = read_state(spark, self.output)
        return None if out is None else latest_version(out, KEY)
