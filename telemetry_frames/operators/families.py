"""Families of samples: combining collectors, deduplication, nesting and lookups.

An *occurrence* of a family is ``(emitter_id, collector_ord, source_name)``:
one collector's family built from one source name. Deduplication keeps, per
``(emitter_id, family, type)``, every row of the greatest occurrence, so
families survive whole and values are never summed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetry_frames.functions.labels import literal_labels
from telemetry_frames.schema import COLLECTED_COLUMNS, LABELS

# Registration order of the built-in collectors.
COLLECTOR_ORDER = (("dropwizard", 1), ("jmx", 2))


def combine_collectors(instruments: DataFrame | None = None, jmx: DataFrame | None = None) -> DataFrame:
    """Union the enabled collectors' samples, instruments first (1) and JMX second (2).

    A switched-off collector is simply left out of the union, so it is never computed.
    """
    parts = []
    for frame, (name, ordinal) in zip((instruments, jmx), COLLECTOR_ORDER):
        if frame is None:
            continue
        parts.append(frame.withColumn("collector", F.lit(name)).withColumn("collector_ord", F.lit(ordinal))
                     .select(*COLLECTED_COLUMNS))
    if not parts:
        raise ValueError("at least one collector must be enabled")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dedupe_families(df: DataFrame, scope: Sequence[str] = ("emitter_id",)) -> DataFrame:
    """Keep every row of the last occurrence of each ``(family, type)`` within ``scope``.

    "Last" is the greatest ``(collector_ord, source_name)``, comparing names by
    code point (byte order of UTF-8). One window clustered on
    ``(scope, family, type)``: a partition is one family's rows, bounded by the
    number of its sources and samples, not by data volume. Idempotent and
    independent of partitioning.
    """
    w = Window.partitionBy(*scope, "family", "type")
    occ = F.struct("collector_ord", "source_name")
    return (df.withColumn("_best", F.max(occ).over(w))
            .filter(occ == F.col("_best")).drop("_best"))


SAMPLE_STRUCT = ("name", "labels", "value", "timestamp_ms")


def nest_families(df: DataFrame) -> DataFrame:
    """One row per occurrence with its ordered sample list.

    Samples are sorted by name, then labels entry by entry (a prefix first).
    """
    return (df.groupBy("emitter_id", "collector_ord", "source_name", "family", "type", "help")
            .agg(F.array_sort(F.collect_list(F.struct(*SAMPLE_STRUCT))).alias("samples")))


def flatten_families(nested: DataFrame) -> DataFrame:
    """One row per sample with ``sample_ord``, its 1-based list position."""
    out = nested.select("emitter_id", "collector_ord", "source_name", "family", "type", "help",
                        F.posexplode("samples").alias("_pos", "_s"))
    return out.select("emitter_id", "collector_ord", "source_name", "family", "type", "help",
                      (F.col("_pos") + 1).cast("int").alias("sample_ord"),
                      *[F.col(f"_s.{c}").alias(c) for c in SAMPLE_STRUCT])


def select_names(df: DataFrame, names: DataFrame | Sequence[str] | None) -> DataFrame:
    """Restrict to sample names in ``names``, then deduplicate what remains.

    Selection comes first, so an occurrence that would have lost to one without
    selected names can survive. An empty or missing set keeps every row.
    ``names`` may be a one-column frame; it is semi-joined, never collected.
    """
    if names is None:
        return dedupe_families(df)
    if isinstance(names, DataFrame):
        col = names.columns[0]
        wanted = names.select(F.col(col).alias("name")).filter(F.col("name").isNotNull()).distinct()
        if wanted.isEmpty():
            return dedupe_families(df)
        return dedupe_families(df.join(wanted, "name", "left_semi").select(*df.columns))
    names = list(names)
    if not names:
        return dedupe_families(df)
    return dedupe_families(df.filter(F.col("name").isin(*names)))


def sample_value(df: DataFrame, emitters: DataFrame, name: str,
                 labels: Sequence[tuple[str, str]] = ()) -> DataFrame:
    """Value of one series per emitter, bypassing deduplication; the first hit wins.

    "First" is the smallest ``source_name``. The name filter runs before the
    aggregation, so only matching rows are shuffled. Every emitter of
    ``emitters`` gets a row, null when nothing matches.
    """
    want = literal_labels(list(labels))
    hits = (df.filter((F.col("name") == F.lit(name)) & (F.col("labels").cast(LABELS) == want))
            .groupBy("emitter_id").agg(F.min_by("value", "source_name").alias("value")))
    return emitters.select("emitter_id").distinct().join(hits, "emitter_id", "left")
