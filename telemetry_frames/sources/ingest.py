"""Cleaning raw observations and JMX dumps into typed tables.

Both steps group on the record identity (one observation, one dump value), so
no group is larger than the copies of one record; quarantined rows are split
off with a reason instead of being dropped silently.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetry_frames.functions.timefmt import utc_date
from telemetry_frames.schema import KINDS

OBSERVATION_COLUMNS = ("emitter_id", "raw_name", "kind", "ts", "seq", "value", "received_at")

# Text values of a JMX attribute that parse as numbers.
DECIMAL_LITERAL = r"\A[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
SPECIAL_NUMBERS = ("NaN", "Infinity", "-Infinity")


@dataclass
class Ingested:
    """Rows kept for downstream work and rows set aside with a reason."""

    clean: DataFrame
    quarantine: DataFrame


def first_deliveries(observations: DataFrame) -> DataFrame:
    """One row per ``(emitter_id, seq)``: the earliest delivery.

    Ties on ``received_at`` go to the greatest value (nulls last), then the
    greatest raw name. A ranking window clustered on the observation identity:
    one shuffle and one sort, and a partition holds the copies of one
    observation only, so a process with many rows spreads over all tasks.
    """
    w = Window.partitionBy("emitter_id", "seq").orderBy(
        F.col("received_at").asc(), F.col("value").desc_nulls_last(), F.col("raw_name").desc())
    return (observations.withColumn("_rank", F.row_number().over(w))
            .filter(F.col("_rank") == 1).select(*OBSERVATION_COLUMNS))


def observation_problem() -> F.Column:
    """Reason a kept observation is invalid, or null when it is valid."""
    kind, value = F.col("kind"), F.col("value")
    non_finite = F.isnan(value) | (F.abs(value) == F.lit(float("inf")))
    return (F.when(kind.isNull() | ~kind.isin(*KINDS), F.lit("unknown_kind"))
            .when(value.isNull(), F.lit("null_value"))
            .when(non_finite & (kind != "gauge"), F.lit("non_finite_value")))


def ingest_observations(observations: DataFrame) -> Ingested:
    """Deduplicate redeliveries, split off invalid rows and add ``obs_date`` (UTC)."""
    kept = first_deliveries(observations).withColumn("_problem", observation_problem())
    clean = (kept.filter(F.col("_problem").isNull()).drop("_problem")
             .withColumn("obs_date", utc_date("ts")))
    quarantine = kept.filter(F.col("_problem").isNotNull()).withColumnRenamed("_problem", "reason")
    return Ingested(clean, quarantine)


def clean_observations(observations: DataFrame) -> DataFrame:
    return ingest_observations(observations).clean


def parse_jmx_value(c) -> F.Column:
    """Number of a JMX attribute text, or null when it is not a number or boolean."""
    v = F.regexp_replace(F.col(c) if isinstance(c, str) else c, r"\A\s+|\s+\z", "")
    low = F.lower(v)
    return (F.when(v.rlike(DECIMAL_LITERAL) | v.isin(*SPECIAL_NUMBERS), v.try_cast("double"))
            .when(low == "true", F.lit(1.0))
            .when(low == "false", F.lit(0.0)))


def object_properties() -> F.Column:
    """Ordered ``(name, value)`` properties of ``object_name``, split at the first ``=``."""
    return F.expr(
        "transform(CASE WHEN instr(object_name, ':') = 0 OR substring(object_name, instr(object_name, ':') + 1) = '' "
        "THEN array() ELSE split(substring(object_name, instr(object_name, ':') + 1), ',', -1) END, "
        "p -> named_struct('name', CASE WHEN instr(p, '=') > 0 THEN substring(p, 1, instr(p, '=') - 1) ELSE p END, "
        "'value', CASE WHEN instr(p, '=') > 0 THEN substring(p, instr(p, '=') + 1) ELSE '' END))"
    )


def ingest_mbean_dumps(mbeans: DataFrame) -> Ingested:
    """Typed JMX dump rows: one per ``(emitter_id, snapshot_ts, object_name, attribute)``.

    Values that are neither numbers nor booleans are quarantined. Repeated rows
    count once; when their numbers differ the greatest wins (NaN greatest).
    """
    parsed = mbeans.withColumn("_num", parse_jmx_value("value"))
    quarantine = (parsed.filter(F.col("_num").isNull()).drop("_num")
                  .withColumn("reason", F.when(F.col("value").isNull(), F.lit("null_value"))
                              .when(F.regexp_replace("value", r"\A\s+|\s+\z", "") == "", F.lit("empty_value"))
                              .otherwise(F.lit("not_numeric"))))
    typed = (parsed.filter(F.col("_num").isNotNull())
             .groupBy("emitter_id", "snapshot_ts", "object_name", "attribute")
             .agg(F.max("_num").alias("value")))
    typed = typed.withColumn(
        "domain",
        F.when(F.contains("object_name", F.lit(":")), F.substring_index("object_name", ":", 1))
        .otherwise(F.col("object_name")),
    ).withColumn("properties", object_properties().cast(
        "array<struct<name:string,value:string>>"))
    return Ingested(typed, quarantine)
