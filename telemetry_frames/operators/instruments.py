"""Instrument readings from observations, and their export as metric families.

Each instrument is ``(emitter_id, raw_name, kind)``. Counters and meters sum
their increments, gauges keep their latest value, histograms and timers keep
a six-quantile summary and a count. All aggregations are hash aggregations
with partial (map-side) combining, so a process holding a large share of the
rows does not concentrate work in one task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetry_frames.functions.labels import empty_labels, label
from telemetry_frames.functions.names import sanitize_name
from telemetry_frames.operators.quantiles import approx_quantiles, exact_quantiles
from telemetry_frames.schema import LABELS, QUANTILES

SERIES = ("emitter_id", "raw_name")
QUANTILE_SPEC = list(QUANTILES)
# Timer durations are nanoseconds; summaries report seconds.
NANOS_PER_SECOND = 1e9


def _of_kind(obs: DataFrame, *kinds: str) -> DataFrame:
    return obs.filter(F.col("kind").isin(*kinds))


def counter_totals(obs: DataFrame) -> DataFrame:
    """Running total and number of increments of every counter."""
    return (_of_kind(obs, "counter").groupBy(*SERIES)
            .agg(F.sum("value").alias("value"), F.count(F.lit(1)).alias("n")))


def meter_totals(obs: DataFrame) -> DataFrame:
    """Total number of marks of every meter."""
    return _of_kind(obs, "meter").groupBy(*SERIES).agg(F.sum("value").alias("value"))


def latest_value() -> Column:
    """Value of the latest observation: greatest ``ts``, then greatest ``seq``."""
    return F.max_by(F.col("value"), F.struct("ts", "seq"))


def gauge_values(obs: DataFrame) -> DataFrame:
    """Latest reading of every gauge (NaN and infinities kept as read) and its time."""
    return (_of_kind(obs, "gauge").groupBy(*SERIES)
            .agg(F.max_by(F.struct("value", "ts"), F.struct("ts", "seq")).alias("_l"))
            .select(*SERIES, F.col("_l.value").alias("value"), F.col("_l.ts").alias("ts")))


def _scaled(obs: DataFrame) -> DataFrame:
    """Histogram values as they are, timer durations in seconds."""
    return obs.withColumn("value", F.when(F.col("kind") == "timer", F.col("value") / F.lit(NANOS_PER_SECOND))
                          .otherwise(F.col("value")))


def summaries(obs: DataFrame, kinds=("histogram", "timer"), approx: bool = False,
              accuracy: int = 10_000) -> DataFrame:
    """Six-quantile summary and count per ``(emitter_id, raw_name, kind)`` of histograms and timers.

    Exact by default; ``approx=True`` uses a mergeable sketch with rank error
    at most ``n / accuracy``.
    """
    rows = _scaled(_of_kind(obs, *kinds))
    keys = [*SERIES, "kind"]
    if approx:
        return approx_quantiles(rows, keys, "value", QUANTILE_SPEC, accuracy=accuracy)
    return exact_quantiles(rows, keys, "value", QUANTILE_SPEC)


def histogram_summaries(obs: DataFrame) -> DataFrame:
    return summaries(obs, kinds=("histogram",)).drop("kind")


def timer_summaries(obs: DataFrame) -> DataFrame:
    return summaries(obs, kinds=("timer",)).drop("kind")


def readings(obs: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """The readings table: one row per instrument with value, count and quantiles.

    ``as_of`` keeps only observations with ``ts`` at or before it and stamps
    ``snapshot_ts``; without it, every observation counts and ``snapshot_ts``
    is each emitter's latest ``ts``.
    """
    if as_of is not None:
        obs = obs.filter(F.col("ts") <= F.lit(as_of))
    keys = [*SERIES, "kind"]
    scalar = (_of_kind(obs, "counter", "meter", "gauge").groupBy(*keys)
              .agg(F.count(F.lit(1)).alias("count"),
                   F.when(F.col("kind") == "gauge", latest_value()).otherwise(F.sum("value")).alias("value"))
              .withColumn("quantiles", F.lit(None).cast("array<struct<q:string,value:double>>")))
    summ = summaries(obs)
    quant = summ.select(*keys, "count", F.lit(None).cast("double").alias("value"),
                        F.array(*[F.struct(F.lit(q).alias("q"), F.col(name).alias("value"))
                                  for q, name in QUANTILES]).alias("quantiles"))
    out = scalar.unionByName(quant)
    if as_of is not None:
        return out.withColumn("snapshot_ts", F.lit(as_of).cast("timestamp"))
    last = obs.groupBy("emitter_id").agg(F.max("ts").alias("snapshot_ts"))
    return out.join(last, "emitter_id")


def _sample(name: Column, labels: Column, value: Column) -> Column:
    return F.struct(name.alias("name"), labels.alias("labels"), value.alias("value"))


def export_instruments(rd: DataFrame) -> DataFrame:
    """Typed metric families of samples from readings.

    Counter: one ``gauge`` sample; gauge: one ``gauge`` sample (none when its
    value is null); meter: one ``counter`` sample ``<f>_total``; histogram and
    timer: a ``summary`` of six quantile samples and ``<f>_count``. ``f`` is the
    sanitised raw name; ``source_name`` keeps the raw name. Values are never
    altered.
    """
    f = sanitize_name(F.col("raw_name"))
    kind = F.col("kind")
    no_labels = empty_labels()
    quantile_samples = F.transform(
        F.col("quantiles"),
        lambda x: _sample(f, F.array(label("quantile", x["q"])).cast(LABELS), x["value"]))
    summary = F.concat(quantile_samples,
                       F.array(_sample(F.concat(f, F.lit("_count")), no_labels, F.col("count").cast("double"))))
    samples = (F.when(kind.isin("counter", "gauge"),
                      F.when(F.col("value").isNotNull() | (kind == "counter"),
                             F.array(_sample(f, no_labels, F.col("value"))))
                      .otherwise(F.array().cast("array<struct<name:string,labels:array<struct<name:string,"
                                                "value:string>>,value:double>>")))
               .when(kind == "meter", F.array(_sample(F.concat(f, F.lit("_total")), no_labels, F.col("value"))))
               .otherwise(summary))
    typ = (F.when(kind.isin("counter", "gauge"), F.lit("gauge"))
           .when(kind == "meter", F.lit("counter"))
           .otherwise(F.lit("summary")))
    out = rd.select("emitter_id", F.col("raw_name").alias("source_name"), f.alias("family"), typ.alias("type"),
                    F.explode(samples).alias("_s"))
    return out.select("emitter_id", "source_name", "family", "type",
                      F.col("_s.name").alias("name"), F.col("_s.labels").cast(LABELS).alias("labels"),
                      F.col("_s.value").alias("value"))


def reading_partials(obs: DataFrame, latest: bool = True) -> DataFrame:
    """Mergeable partial readings: per instrument (and per distinct value for summaries).

    ``n`` rows, ``s`` sum, ``latest`` ``(ts, seq, value)`` and ``max_ts``. Partials
    of several batches merge by summing and taking the latest again, so a
    stream keeps these instead of raw observations to compute exact readings.
    Only gauges need ``latest``; left null for other kinds, rows are combined by hashing instead of sorting.
    """
    v = F.when(F.col("kind").isin("histogram", "timer"), F.col("value"))
    last = [F.max_by(F.struct("ts", "seq", "value"), F.struct("ts", "seq")).alias("latest")] if latest else []
    parts = obs.withColumn("v", v).groupBy("emitter_id", "raw_name", "kind", "v").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("value").alias("s"),
        *last,
        F.max("ts").alias("max_ts"),
    )
    return parts if latest else parts.withColumn("latest", F.lit(None).cast("struct<ts:timestamp,seq:bigint,value:double>"))


def readings_from_partials(parts: DataFrame) -> DataFrame:
    """The readings table (without ``snapshot_ts``) from merged or unmerged partials."""
    keys = [*SERIES, "kind"]
    latest = F.max_by(F.col("latest.value"), F.struct(F.col("latest.ts"), F.col("latest.seq")))
    scalar = (parts.filter(F.col("kind").isin("counter", "meter", "gauge")).groupBy(*keys)
              .agg(F.sum("n").alias("count"),
                   F.when(F.col("kind") == "gauge", latest).otherwise(F.sum("s")).alias("value"))
              .withColumn("quantiles", F.lit(None).cast("array<struct<q:string,value:double>>")))
    rows = parts.filter(F.col("kind").isin("histogram", "timer")).withColumn(
        "value", F.when(F.col("kind") == "timer", F.col("v") / F.lit(NANOS_PER_SECOND)).otherwise(F.col("v")))
    summ = exact_quantiles(rows, keys, "value", QUANTILE_SPEC, weight="n")
    quant = summ.select(*keys, "count", F.lit(None).cast("double").alias("value"),
                        F.array(*[F.struct(F.lit(q).alias("q"), F.col(name).alias("value"))
                                  for q, name in QUANTILES]).alias("quantiles"))
    return scalar.unionByName(quant)
