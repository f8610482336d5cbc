"""The whole history of counters, meters and gauges as stretches of unchanged value.

One instrument may hold a large share of all rows, so no task sees more of it than one slice of time. A slice's
totals are enough to carry values over its borders: what the instrument had reached before it, whether
its first reading changes anything, and when the next change comes after it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetry_frames.functions.timefmt import bucket_index
from telemetry_frames.operators.snapshots import HOUR_MICROS, SERIES


def value_history(obs: DataFrame, slice_micros: int = HOUR_MICROS) -> DataFrame:
    """One row per instrument and longest stretch of unchanged value, from ``valid_from`` up to ``valid_to`` (null: still valid).

    Counters and meters have the sum of all increments so far, gauges their latest reading (greatest ``ts``, then ``seq``).
    Of several rows with one ``ts`` only the value after all of them counts. NaN equals NaN.
    """
    gauge = F.col("kind") == "gauge"
    keys = [*SERIES, "_slice"]
    # The one shuffle of rows: all that follows groups by these keys or more.
    rows = (obs.where(F.col("kind").isin("counter", "meter", "gauge"))
            .select(*SERIES, "ts", "seq", "value", bucket_index("ts", slice_micros).alias("_slice")).repartition(*keys))
    within = Window.partitionBy(*keys).orderBy("ts")
    moments = (rows.groupBy(*keys, "ts").agg(F.sum("value").alias("_step"), F.max_by("value", "seq").alias("_reading"))
               .withColumn("_sum", F.sum("_step").over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
               .withColumn("_opens", F.row_number().over(within) == 1)
               .withColumn("_moves", F.when(gauge, ~F.lag("_reading").over(within).eqNullSafe(F.col("_reading")))
                           .otherwise(F.coalesce(F.col("_step") != 0, F.lit(False)))))

    slices = moments.groupBy(*keys).agg(
        F.max_by("_sum", "ts").alias("_total"), F.max_by("_reading", "ts").alias("_last"), F.min_by("_reading", "ts").alias("_first"),
        F.min_by("_moves", "ts").alias("_first_moves"), F.min("ts").alias("_from"), F.min(F.when(~F.col("_opens") & F.col("_moves"), F.col("ts"))).alias("_inner"))
    along = Window.partitionBy(*SERIES).orderBy("_slice")
    slices = slices.withColumn("_starts", (F.row_number().over(along) == 1) | F.when(
        gauge, ~F.lag("_last").over(along).eqNullSafe(F.col("_first"))).otherwise(F.col("_first_moves")))
    change = F.when(F.col("_starts"), F.col("_from")).otherwise(F.col("_inner"))
    slices = slices.select(
        *keys, "_starts", F.coalesce(F.sum("_total").over(along.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)).alias("_before"),
        F.min(change).over(along.rowsBetween(1, Window.unboundedFollowing)).alias("_next"))

    changes = moments.join(slices, keys).where(F.when(F.col("_opens"), F.col("_starts")).otherwise(F.col("_moves")))
    return changes.select(*SERIES, F.col("ts").alias("valid_from"), F.coalesce(F.lead("ts").over(within), "_next").alias("valid_to"),
                          F.when(gauge, F.col("_reading")).otherwise(F.col("_before") + F.col("_sum")).alias("value"))


def values_at(history: DataFrame, moment: datetime | Column) -> DataFrame:
    """Value of every instrument at ``moment``, observations at that very time included; those that start later have no row."""
    at = moment if isinstance(moment, Column) else F.lit(moment)
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select(*SERIES, "value")
