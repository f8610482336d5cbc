"""Exact and approximate per-series quantiles that stay parallel on hot series.

The exact index rule is the sorted value at zero-based position
``min(floor(q*n), n-1)`` over every observation (no sampling, no decay), so the
median of 1, 2, 3, 4 is 3.

A window partitioned by series would put a whole series in one task, and one
series may hold a large share of all rows. Instead the exact version

1. collapses rows to ``(series, value, count)`` with a map-side combined
   aggregation (repeated values cost nothing more),
2. range-partitions those rows on ``(series, value)``, so a hot series is cut
   across many tasks in value order,
3. ranks rows inside each ``(partition, series)`` slice (bounded by the
   partition size) and adds the slice's offset, the sum of the counts of the
   same series in lower partitions (a table of at most partitions x series
   rows),
4. picks, per quantile, the value whose rank interval holds the target index,
   with a final aggregation that again combines map-side.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetry_frames.storage import materialize


def quantile_index(q, n: Column) -> Column:
    """Zero-based index ``min(floor(q*n), n-1)`` of quantile ``q`` among ``n`` sorted values.

    ``q`` is taken as an exact decimal fraction and the floor is integer
    division, so no rounding of ``q*n`` can move the index.
    """
    frac = Fraction(str(q))
    scaled = n.cast("long") * F.lit(frac.numerator)
    idx = ((scaled - F.pmod(scaled, F.lit(frac.denominator))) / F.lit(frac.denominator)).cast("long")
    return F.least(idx, n.cast("long") - 1)


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str,
                    quantiles: Sequence[tuple[str, str]], partitions: int | None = None,
                    count_col: str = "count", weight: str | None = None) -> DataFrame:
    """One row per key with ``count_col`` and one column per ``(q, name)`` in ``quantiles``.

    With ``weight``, each input row stands for that many observations of its
    value (pre-aggregated counts, as kept by the streaming report).
    """
    keys = list(keys)
    spark = df.sparkSession
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    count = F.sum(weight).cast("long") if weight else F.count(F.lit(1))
    counted = df.groupBy(*keys, value).agg(count.alias("_c"))
    # Stored with their slice numbers: the range bounds are sampled, so a second run could draw others.
    ranged = materialize(counted.repartitionByRange(partitions, *[F.col(k) for k in keys], F.col(value))
                         .withColumn("_p", F.spark_partition_id()))
    slice_w = Window.partitionBy("_p", *keys)
    # Both windows share one clustering on (partition, series): one exchange and sort.
    ranked = (ranged
              .withColumn("_hi_local", F.sum("_c").over(
                  slice_w.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)))
              .withColumn("_slice", F.sum("_c").over(slice_w)))
    # Already clustered on (partition, series), so this aggregation adds no shuffle.
    slices = ranked.groupBy("_p", *keys).agg(F.max("_slice").alias("_slice"))
    order_w = Window.partitionBy(*keys).orderBy("_p")
    slices = (slices
              .withColumn("_off", F.sum("_slice").over(order_w.rowsBetween(Window.unboundedPreceding, -1)))
              .withColumn("_n", F.sum("_slice").over(Window.partitionBy(*keys)))
              .fillna(0, subset=["_off"])
              .drop("_slice"))
    joined = ranked.join(slices, ["_p", *keys])
    hi = F.col("_off") + F.col("_hi_local")
    lo = hi - F.col("_c")
    picks = []
    for q, name in quantiles:
        idx = quantile_index(q, F.col("_n"))
        picks.append(F.max(F.when((lo <= idx) & (idx < hi), F.col(value))).alias(name))
    return joined.groupBy(*keys).agg(F.max("_n").alias(count_col), *picks)


def approx_quantiles(df: DataFrame, keys: Sequence[str], value: str,
                     quantiles: Sequence[tuple[str, str]], accuracy: int = 10_000,
                     count_col: str = "count") -> DataFrame:
    """``percentile_approx`` per key: rank error at most ``n / accuracy``; count exact.

    The sketch aggregate merges partial states, so hot keys are combined map-side.
    """
    qs = F.array(*[F.lit(float(q)) for q, _ in quantiles])
    agg = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col),
                                F.percentile_approx(value, qs, accuracy).alias("_qs"))
    return agg.select(*keys, count_col, *[F.col("_qs")[i].alias(name) for i, (_, name) in enumerate(quantiles)])
