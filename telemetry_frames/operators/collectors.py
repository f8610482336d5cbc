"""Collector registration state: which collectors are active, admitted or retired."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetry_frames.storage import materialize


def active_collectors(log: DataFrame) -> DataFrame:
    """Final state and registration order of each ``(emitter_id, collector)`` in the log.

    ``active`` when the last event (by ``at``, then ``event_id``) registers;
    ``position`` ranks an emitter's collectors by latest registration time,
    then name, with never-registered ones last.
    """
    state = (log.groupBy("emitter_id", "collector")
             .agg(F.max_by("action", F.struct("at", "event_id")).alias("_last"),
                  F.max(F.when(F.col("action") == "register", F.col("at"))).alias("last_registered_at")))
    w = Window.partitionBy("emitter_id").orderBy(F.col("last_registered_at").asc_nulls_last(),
                                                 F.col("collector").asc())
    return state.select("emitter_id", "collector", (F.col("_last") == "register").alias("active"),
                        "last_registered_at", F.row_number().over(w).cast("int").alias("position"))


def drop_collectors(samples: DataFrame, retired: DataFrame) -> DataFrame:
    """Remove samples of retired ``(emitter_id, collector)`` pairs; unknown pairs are kept."""
    return samples.join(retired.select("emitter_id", "collector"), ["emitter_id", "collector"], "left_anti")


def drop_retired_collectors(samples: DataFrame, active: DataFrame) -> DataFrame:
    return drop_collectors(samples, active.filter(~F.col("active")))


def admit_collectors(active: DataFrame, offered: DataFrame) -> DataFrame:
    """Registration rule: a collector clashing with an earlier admitted one is refused whole.

    ``active`` holds active collectors with ``position``; ``offered`` holds
    ``(emitter_id, collector, name)`` of the sample names each offers. The
    collectors of one emitter are walked in position order, one join per
    position (an emitter has a handful of collectors), and names are compared
    with an equi-join, so no group is gathered into one task.
    """
    act = active.filter("active").select("emitter_id", "collector", "position")
    names = materialize(offered.select("emitter_id", "collector", "name").distinct()
                        .join(act, ["emitter_id", "collector"]))
    max_pos = act.agg(F.max("position")).first()[0] or 0
    admitted_names = None
    decided = None
    for pos in range(1, max_pos + 1):
        here = act.filter(F.col("position") == pos)
        mine = names.filter(F.col("position") == pos)
        if admitted_names is None:
            clashes = here.withColumn("clashes", F.lit(0).cast("long"))
        else:
            hits = (mine.join(admitted_names, ["emitter_id", "name"], "left_semi")
                    .groupBy("emitter_id", "collector").agg(F.count(F.lit(1)).alias("clashes")))
            clashes = here.join(hits, ["emitter_id", "collector"], "left").fillna(0, subset=["clashes"])
        clashes = clashes.withColumn("admitted", F.col("clashes") == 0)
        # Stored, so that a later step's plan doesn't hold those of all steps before it.
        clashes = materialize(clashes)
        newly = mine.join(clashes.filter("admitted").select("emitter_id", "collector"), ["emitter_id", "collector"],
                          "left_semi").select("emitter_id", "name")
        admitted_names = newly if admitted_names is None else admitted_names.unionByName(newly)
        decided = clashes if decided is None else decided.unionByName(clashes)
    if decided is None:
        return act.filter(F.lit(False)).withColumn("clashes", F.lit(0).cast("long")) \
            .withColumn("admitted", F.lit(True))
    return decided.select("emitter_id", "collector", "position", F.col("clashes").cast("long"), "admitted")
