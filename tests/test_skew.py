"""Results stay exact when one process holds a third of the rows and one observation many copies."""

import random


from telemetry_frames.operators import instruments
from telemetry_frames.sources.ingest import ingest_observations

from builders import observations


def skewed_rows():
    rng = random.Random(5)
    rows = []
    seq = {}
    for i in range(3000):
        e = 1 if i % 3 == 0 else rng.randint(2, 40)
        seq[e] = seq.get(e, 0) + 1
        kind = ["counter", "gauge", "histogram", "timer", "meter"][i % 5]
        rows.append((e, f"{kind}.m{i % 4}", kind, i, seq[e], float(rng.randint(0, 30)), i + 1))
    # One observation delivered 400 times; the first delivery has the smallest arrival time.
    hot = (1, "counter.hot", "counter", 5000, 999999, 7.0)
    rows += [hot + (5000 + 10 + k,) for k in range(400)]
    rows.append(hot + (5001,))
    return rows


def brute_force(rows):
    first = {}
    for r in rows:
        key = (r[0], r[4])
        if key not in first or r[6] < first[key][6]:
            first[key] = r
    return list(first.values())


def test_hot_process_and_hot_copies(spark):
    rows = skewed_rows()
    df = observations(spark, rows).repartition(9)
    clean = ingest_observations(df).clean
    kept = brute_force(rows)
    assert clean.count() == len(kept)
    totals = {(r.emitter_id, r.raw_name): (r.value, r.n) for r in instruments.counter_totals(clean).collect()}
    want = {}
    for e, name, kind, _, _, v, _ in kept:
        if kind == "counter":
            s, n = want.get((e, name), (0.0, 0))
            want[(e, name)] = (s + v, n + 1)
    assert totals == want
    assert totals[(1, "counter.hot")] == (7.0, 1)
    summ = {(r.emitter_id, r.raw_name): r for r in instruments.histogram_summaries(clean).collect()}
    for (e, name), r in summ.items():
        v = sorted(x[5] for x in kept if x[0] == e and x[1] == name)
        n = len(v)
        assert r["count"] == n
        assert r.p50 == v[min(n // 2, n - 1)] and r.p999 == v[min(n * 999 // 1000, n - 1)]
