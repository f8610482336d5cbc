"""Scheduled reports against going through every due moment in plain Python."""

import random
import tempfile
from datetime import timedelta

from telemetry_frames import storage
from telemetry_frames.operators.schedule import report_slots, scheduled_reports, slot_updates
from telemetry_frames.streaming.schedule import ScheduleStream

from builders import T0, at, observations

PERIODS = {1: 10_000, 2: 7_000, 3: 60_000, 4: 10_000}
LOG = "event_id long, emitter_id long, collector string, action string, at timestamp"


def tables(spark):
    draw = random.Random(1)
    # Process 3 is quiet, process 9 unknown, and some observations come from before a process's start.
    rows = [(draw.choice([1, 1, 2, 4, 9]), f"n{draw.randrange(6)}", draw.choice(["counter", "gauge"]), draw.choice([draw.randrange(-20, 200), 70]), i, 1.0) for i in range(120)]
    events = [(1, 1, "dropwizard", "register", at(3)), (2, 1, "jmx", "register", at(10)), (3, 1, "dropwizard", "unregister", at(50)), (4, 1, "jmx", "unregister", at(80)),
              (5, 1, "jmx", "register", at(120)), (6, 1, "jmx", "unregister", at(120)), (7, 1, "dropwizard", "register", at(150)),
              (8, 2, "jmx", "register", at(-50)), (9, 3, "jmx", "register", at(0)), (10, 4, "jmx", "unregister", at(0))]
    schedule = spark.createDataFrame([(e, T0, p) for e, p in PERIODS.items()], "emitter_id long, started_at timestamp, period_ms long")
    return rows, events, schedule


def expected(rows, events, until):
    out = []
    for emitter, period in PERIODS.items():
        moment = timedelta(milliseconds=period)
        for k in range(1, int(until / moment) + 1):
            due = T0 + k * moment
            state = {}
            for _, e, collector, action, when in sorted(events, key=lambda x: (x[4], x[0])):
                if e == emitter and when <= due:
                    state[collector] = action
            if "register" in state.values():
                own = [(at(r[3]), r[1:3]) for r in rows if r[0] == emitter and at(r[3]) < due]
                out.append((emitter, due.replace(tzinfo=None), len({x for _, x in own}), sum(t >= due - moment for t, _ in own)))
    return sorted(out)


def test_every_due_report_is_there_with_its_counts(spark):
    rows, events, schedule = tables(spark)
    obs = observations(spark, rows)
    found = scheduled_reports(slot_updates(report_slots(obs, schedule)), spark.createDataFrame(events, LOG), schedule, at(200))
    assert sorted(map(tuple, found.collect())) == expected(rows, events, timedelta(seconds=200))


def test_batches_and_replays_change_nothing(spark):
    rows, events, schedule = tables(spark)
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    log = spark.createDataFrame(events, LOG)
    parts = [observations(spark, x) for x in (rows[:50], rows[40:90], rows[90:])]
    for batch, part in enumerate(parts):
        ScheduleStream(state, schedule, compact_every=2).process(part, batch)
    ScheduleStream(state, schedule, compact_every=2).process(parts[-1], 2)
    found = ScheduleStream(state, schedule).result(spark, log, at(200))
    assert sorted(map(tuple, found.collect())) == expected(rows, events, timedelta(seconds=200))


def test_observations_are_not_shuffled_to_find_their_period(spark):
    rows, _, schedule = tables(spark)
    stream = ScheduleStream(tempfile.mkdtemp(prefix="run-", dir="/tmp"), storage.materialize(schedule))
    plan = report_slots(observations(spark, rows), stream.schedule)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
    assert "SortMergeJoin" in report_slots(observations(spark, rows), storage.broadcast_if_small(storage.materialize(schedule), rows=3))._jdf.queryExecution().executedPlan().toString()
