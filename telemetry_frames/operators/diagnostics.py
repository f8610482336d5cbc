"""Health checks of the telemetry itself: collisions, conflicts, lateness, redelivery, cardinality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetry_frames.functions.timefmt import bucket_end, bucket_index, seconds_between


def name_collisions(exported: DataFrame) -> DataFrame:
    """Families fed by two or more raw names after cleaning, and the one deduplication keeps."""
    per_source = exported.groupBy("emitter_id", "family", "type", "source_name").agg(
        F.count(F.lit(1)).alias("_n"))
    grouped = per_source.groupBy("emitter_id", "family", "type").agg(
        F.array_sort(F.collect_list("source_name")).alias("sources"),
        F.max("source_name").alias("survivor"),
        F.sum("_n").alias("_total"),
        F.max_by("_n", "source_name").alias("_kept"),
    ).filter(F.size("sources") >= 2)
    return grouped.select("emitter_id", "family", "type", "sources", "survivor",
                          (F.col("_total") - F.col("_kept")).cast("long").alias("n_lost_samples"))


def type_conflicts(exported: DataFrame) -> DataFrame:
    """Family names one process exports with more than one type."""
    return (exported.groupBy("emitter_id", "family")
            .agg(F.array_sort(F.collect_set("type")).alias("types"), F.count(F.lit(1)).alias("n_samples"))
            .filter(F.size("types") >= 2))


def late_observations(clean_obs: DataFrame, period_micros: int = 10_000_000) -> DataFrame:
    """Per emitter: observations, those received at or after the end of their period, worst delay."""
    end = bucket_end(bucket_index("ts", period_micros), period_micros)
    return clean_obs.groupBy("emitter_id").agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.count(F.when(F.col("received_at") >= end, True)).alias("n_missed"),
        F.max(seconds_between("received_at", "ts")).alias("max_delay_s"),
    )


def observation_redeliveries(observations: DataFrame) -> DataFrame:
    """Per emitter: rows, distinct observations, redeliveries and the widest arrival gap.

    Two aggregation levels, both combined map-side: per ``(emitter_id, seq)``, then per emitter.
    """
    per_obs = observations.groupBy("emitter_id", "seq").agg(
        F.count(F.lit(1)).alias("_rows"),
        (F.max(F.unix_micros("received_at")) - F.min(F.unix_micros("received_at"))).alias("_gap_us"),
    )
    return per_obs.groupBy("emitter_id").agg(
        F.sum("_rows").alias("n_rows"),
        F.count(F.lit(1)).alias("n_observations"),
        (F.sum("_rows") - F.count(F.lit(1))).alias("n_redelivered"),
        (F.coalesce(F.max("_gap_us"), F.lit(0)) / F.lit(1e6)).alias("max_gap_s"),
    )


def series_count_approx(observations: DataFrame, jobs: DataFrame) -> DataFrame:
    """Distinct raw names and processes per push job, counted in the same way for jobs of any size.

    Rows are reduced to series before they meet the jobs table, and to distinct
    ``(job, raw_name)`` pairs before they are counted, so no task holds a whole job's names.
    """
    series = observations.select("emitter_id", "raw_name").distinct()
    tagged = (series.join(jobs.select("emitter_id", "job"), "emitter_id", "left")
              .withColumn("job", F.coalesce("job", F.lit("unknown"))))
    names = tagged.select("job", "raw_name").distinct().groupBy("job").agg(F.count(F.lit(1)).alias("n_names"))
    emitters = tagged.select("job", "emitter_id").distinct().groupBy("job").agg(F.count(F.lit(1)).alias("n_emitters"))
    return names.join(emitters, "job").select("job", "n_names", "n_emitters")


def jmx_dropped_attributes(quarantined: DataFrame) -> DataFrame:
    """Quarantined JMX attribute rows by bean and attribute, repeats included."""
    return quarantined.groupBy("object_name", "attribute").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("emitter_id").alias("n_emitters"))
