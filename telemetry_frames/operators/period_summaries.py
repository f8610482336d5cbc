"""Quantiles of histograms and timers at the end of every reporting period, from mergeable sketches.

Each period with observations gets one KLL sketch, built map-side. A running merge over
an instrument's periods then gives the quantiles of all its values so far, so no period reads earlier observations again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetry_frames.functions.timefmt import bucket_end, bucket_index
from telemetry_frames.operators.instruments import NANOS_PER_SECOND
from telemetry_frames.operators.snapshots import SERIES
from telemetry_frames.schema import QUANTILES

#: Sketch size. Ranks are off by less than 0.4 % of the count (with 99 % confidence), and exact up to about this many values.
SKETCH_SIZE = 1024


def periodic_summaries(obs: DataFrame, period_micros: int = 10_000_000, sketch_size: int = SKETCH_SIZE) -> DataFrame:
    """Exact count and approximate quantiles of every histogram and timer at the end of each period, unchanged ones included.

    Periods run from an instrument's first observation to its process's last of any kind. Timers are given in seconds.
    """
    rows = obs.withColumn("_k", bucket_index("ts", period_micros))
    last = rows.groupBy("emitter_id").agg(F.max("_k").alias("_last"))
    value = F.when(F.col("kind") == "timer", F.col("value") / F.lit(NANOS_PER_SECOND)).otherwise(F.col("value"))
    periods = (rows.where(F.col("kind").isin("histogram", "timer")).groupBy(*SERIES, "_k")
               .agg(F.count(F.lit(1)).alias("_n"), F.kll_sketch_agg_double(value, sketch_size).alias("_sketch")))
    along = Window.partitionBy(*SERIES).orderBy("_k")
    so_far = along.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = periods.select(*SERIES, "_k", (F.lead("_k").over(along) - 1).alias("_until"), F.sum("_n").over(so_far).alias("count"),
                             F.kll_merge_agg_double("_sketch", sketch_size).over(so_far).alias("_sketch"))
    ranks = F.array(*[F.lit(float(q)) for q, _ in QUANTILES])
    found = running.select(*SERIES, "_k", "_until", "count", F.kll_sketch_get_quantile_double("_sketch", ranks).alias("_found"))
    spread = found.join(last, "emitter_id").withColumn("_at", F.explode(F.sequence("_k", F.coalesce("_until", "_last"))))
    return spread.select(*SERIES, bucket_end("_at", period_micros).alias("snapshot_ts"), "count",
                         *[F.col("_found")[i].alias(name) for i, (_, name) in enumerate(QUANTILES)])
