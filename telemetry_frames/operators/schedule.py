"""Reports that fall due on every process's own period, for as long as one of its collectors is registered.

Counts change only in periods with observations. So running values are computed over those, and
each is then spread over the reports up to the next one; quiet processes cost no more than their reports.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetry_frames.functions.timefmt import floor_div

INSTRUMENT = ("emitter_id", "raw_name", "kind")


def report_slots(observations: DataFrame, schedule: DataFrame) -> DataFrame:
    """``observations`` of scheduled processes with the number of whole periods from their start (``slot``; -1 before it).

    ``schedule`` has ``emitter_id``, ``started_at`` and ``period_ms``.
    """
    since = F.unix_micros("ts") - F.unix_micros("started_at")
    slot = F.greatest(floor_div(since, F.col("period_ms") * 1000), F.lit(-1))
    return observations.join(schedule, "emitter_id").select(*observations.columns, slot.cast("long").alias("slot"))


def slot_updates(slotted: DataFrame) -> DataFrame:
    """Updates of every instrument in every slot (``n``); counts of the same slot add up."""
    return slotted.groupBy(*INSTRUMENT, "slot").agg(F.count(F.lit(1)).alias("n"))


def registered_reports(collector_log: DataFrame, schedule: DataFrame, until: datetime) -> DataFrame:
    """Ranges of report numbers (``first`` to ``last``, from 1) of every process at which a collector is registered; they don't overlap.

    An event counts from its own moment on; of events at one moment, the one with the largest id does.
    """
    events = Window.partitionBy("emitter_id", "collector").orderBy("at", "event_id")
    spans = collector_log.withColumn("end", F.lead("at").over(events)).where("action = 'register'").join(schedule, "emitter_id")
    period = F.col("period_ms") * 1000
    # The first report at or after a moment.
    number = lambda moment: -floor_div(F.unix_micros("started_at") - F.unix_micros(moment), period)
    final = floor_div(F.unix_micros(F.lit(until).cast("timestamp")) - F.unix_micros("started_at"), period)
    ranges = spans.select("emitter_id", F.greatest(number("at"), F.lit(1)).alias("first"), F.least(F.coalesce(number("end") - 1, final), final).alias("last"))
    order = Window.partitionBy("emitter_id").orderBy("first", "last")
    before = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    ranges = ranges.where("first <= last").withColumn("first", F.greatest("first", F.coalesce(before + 1, "first")))
    return ranges.where("first <= last")


def scheduled_reports(updates: DataFrame, collector_log: DataFrame, schedule: DataFrame, until: datetime) -> DataFrame:
    """One row per due report: ``emitter_id``, ``report_at``, ``n_instruments`` seen before it and ``n_updates`` in its period.

    ``updates`` comes from ``slot_updates``, in one or more parts. Reports are due up to and including ``until``, whether or not anything is new.
    """
    firsts = updates.groupBy(*INSTRUMENT).agg(F.min("slot").alias("slot")).groupBy("emitter_id", "slot").agg(F.count(F.lit(1)).alias("new"))
    changes = (updates.groupBy("emitter_id", "slot").agg(F.sum("n").alias("n")).join(firsts, ["emitter_id", "slot"], "left")
               .unionByName(schedule.select("emitter_id", F.lit(-1).cast("long").alias("slot")), allowMissingColumns=True)
               .groupBy("emitter_id", "slot").agg(F.sum("n").alias("n"), F.coalesce(F.sum("new"), F.lit(0)).alias("new")))
    order = Window.partitionBy("emitter_id").orderBy("slot")
    running = changes.select("emitter_id", "slot", "n", F.sum("new").over(order).alias("n_instruments"), F.lead("slot").over(order).alias("next"))
    # What happens in a slot is first reported at its end, which is the report after it.
    due = running.join(registered_reports(collector_log, schedule, until), "emitter_id")
    due = due.withColumn("from", F.greatest(F.col("slot") + 1, "first")).withColumn("to", F.least(F.coalesce("next", "last"), "last")).where("from <= to")
    rows = due.select("emitter_id", "slot", "n", "n_instruments", F.explode(F.sequence("from", "to")).alias("number")).where("number > 0").join(schedule, "emitter_id")
    at = F.timestamp_micros(F.unix_micros("started_at") + F.col("number") * F.col("period_ms") * 1000)
    updated = F.when(F.col("number") == F.col("slot") + 1, F.col("n"))
    return rows.select("emitter_id", at.alias("report_at"), "n_instruments", F.coalesce(updated, F.lit(0)).alias("n_updates"))
