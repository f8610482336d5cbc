"""Value history, summaries of every period, and executors beside their run."""

import random

from builders import at, emitters, observations

from telemetry_frames.functions.timefmt import MICROS_PER_SECOND
from telemetry_frames.operators import history, period_summaries, runs
from telemetry_frames.operators.snapshots import periodic_snapshots

NAN = float("nan")


def test_stretches_join_over_slices_and_skip_what_changes_nothing(spark):
    rows = [(1, "c", "counter", 0, 1, 0.0), (1, "c", "counter", 5, 2, 2.0), (1, "c", "counter", 15, 3, 0.0), (1, "c", "counter", 35, 4, 3.0),
            (1, "c", "counter", 36, 5, 1.0), (1, "c", "counter", 36, 6, -1.0),
            (1, "g", "gauge", 1, 7, NAN), (1, "g", "gauge", 12, 8, NAN), (1, "g", "gauge", 13, 9, 0.0), (1, "g", "gauge", 25, 10, -0.0),
            (1, "g", "gauge", 26, 12, 4.0), (1, "g", "gauge", 26, 11, 9.0), (1, "t", "timer", 1, 13, 1.0)]
    found = history.value_history(observations(spark, rows), slice_micros=10 * MICROS_PER_SECOND)
    seconds = {r: (r.valid_from.timestamp(), r.valid_to and r.valid_to.timestamp()) for r in found.collect()}
    zero = min(start for start, _ in seconds.values())
    assert sorted((r.raw_name, start - zero, end and end - zero, str(r.value)) for r, (start, end) in seconds.items()) == [
        ("c", 0, 5, "0.0"), ("c", 5, 35, "2.0"), ("c", 35, None, "5.0"), ("g", 1, 13, "nan"), ("g", 13, 26, "0.0"), ("g", 26, None, "4.0")]


def test_looked_up_values_equal_the_snapshots(spark):
    draw = random.Random(5)
    rows = [(e, f"{kind}{i}", kind, draw.randrange(1, 200) + 0.5, n, float(draw.randrange(3)))
            for n, (e, i, kind) in enumerate((draw.randrange(2), draw.randrange(2), draw.choice(["counter", "gauge", "meter"])) for _ in range(300))]
    seen = observations(spark, rows)
    stretches = history.value_history(seen, slice_micros=30 * MICROS_PER_SECOND).cache()
    snapshots = periodic_snapshots(seen).cache()
    for moment in (10, 70, 150):
        want = snapshots.where(snapshots.snapshot_ts == at(moment)).drop("snapshot_ts")
        assert want.count() > 0
        assert sorted(map(tuple, history.values_at(stretches, at(moment)).collect())) == sorted(map(tuple, want.collect()))


def test_every_period_summarises_all_values_so_far(spark):
    draw = random.Random(3)
    values = [(draw.randrange(0, 60) + 0.25, float(draw.randrange(10**6))) for _ in range(6000)]
    rows = [(1, "h", "histogram", t, i, v) for i, (t, v) in enumerate(values)]
    rows += [(1, "t", "timer", 5, 7000, 2e9), (1, "c", "counter", 95, 7001, 1.0)]
    found = period_summaries.periodic_summaries(observations(spark, rows)).orderBy("snapshot_ts").collect()
    assert [(r["count"], r.p50, r.p999) for r in found if r.kind == "timer"] == [(1, 2.0, 2.0)] * 10
    own = [r for r in found if r.kind == "histogram"]
    assert len(own) == 10
    for period, r in enumerate(own, 1):
        so_far = sorted(v for t, v in values if t < 10 * period)
        n = len(so_far)
        assert r["count"] == n
        for q, name in ((0.5, "p50"), (0.75, "p75"), (0.95, "p95"), (0.98, "p98"), (0.99, "p99"), (0.999, "p999")):
            want = min(int(q * n), n - 1)
            low, high = so_far.index(r[name]), n - 1 - so_far[::-1].index(r[name])
            assert low - 0.01 * n - 1 <= want <= high + 0.01 * n + 1


def test_executors_are_ranked_within_their_run(spark):
    known = emitters(spark, [(1, None, "app-1", None, "1", "h"), (2, None, "app-1", None, "2", "h"), (3, None, "app-1", None, "driver", "h"),
                             (4, None, "app-1", "", "1", "h")])
    rows = [(1, "app-1.1.run", "timer", 0, 1, 1e9), (1, "app-1.1.run", "timer", 1, 2, 3e9), (2, "app-1.2.run", "timer", 0, 1, 5e9),
            (3, "app-1.driver.run", "timer", 0, 1, 9e9), (4, "run", "timer", 0, 1, 7e9)]
    found = runs.compare_executors(observations(spark, rows), known)
    assert {tuple(r) for r in found.collect()} == {
        ("app-1", None, 1, "run", 2, 3.0, 3.0, 3, 3.0, 5.0, 2), ("app-1", None, 2, "run", 1, 5.0, 5.0, 3, 3.0, 5.0, 1),
        ("app-1", "", 4, "run", 1, 7.0, 7.0, 1, 7.0, 7.0, 1)}
