"""Instrument readings, exact and approximate quantiles, and their export."""

import random

import numpy as np

from telemetry_frames.operators import instruments
from telemetry_frames.operators.quantiles import exact_quantiles
from telemetry_frames.schema import QUANTILES

from builders import as_pairs, observations


def exact_index(values, q):
    v = sorted(values)
    n = len(v)
    num, den = {"0.5": (1, 2), "0.75": (3, 4), "0.95": (19, 20), "0.98": (49, 50), "0.99": (99, 100),
                "0.999": (999, 1000)}[q]
    return v[min(n * num // den, n - 1)]


def test_counter_and_histogram_export_shapes(spark):
    obs = observations(spark, [(1, "test-metric-sample1", "counter", 1, 1, 1.0),
                               (1, "test-metric-sample2", "histogram", 2, 2, 2.0)])
    out = instruments.export_instruments(instruments.readings(obs)).collect()
    assert len(out) == 8
    fams = {(r.family, r.type) for r in out}
    assert fams == {("test_metric_sample1", "gauge"), ("test_metric_sample2", "summary")}
    summary = sorted((r.name, as_pairs(r.labels), r.value) for r in out if r.type == "summary")
    assert ("test_metric_sample2_count", [], 1.0) in summary
    assert sorted(p[1][0][1] for p in summary if p[1]) == sorted(q for q, _ in QUANTILES)


def test_median_of_four_is_the_third_value(spark):
    obs = observations(spark, [(1, "h", "histogram", i, i, float(v)) for i, v in enumerate([4, 2, 1, 3])])
    row = instruments.histogram_summaries(obs).first()
    assert (row["count"], row.p50, row.p75, row.p999) == (4, 3.0, 4.0, 4.0)


def test_exact_quantiles_match_brute_force_on_a_hot_series(spark):
    rng = random.Random(7)
    rows = []
    seq = 0
    # One series holds most rows, with many repeated values; others are tiny.
    for e, name, n in [(1, "hot", 3000), (1, "small", 3), (2, "hot", 1), (3, "ties", 50)]:
        for _ in range(n):
            seq += 1
            v = float(rng.randint(0, 40)) if name != "ties" else 5.0
            rows.append((e, name, "histogram", seq, seq, v))
    obs = observations(spark, rows).repartition(7)
    got = {(r.emitter_id, r.raw_name): r for r in
           exact_quantiles(obs, ["emitter_id", "raw_name"], "value", QUANTILES, partitions=5).collect()}
    series = {}
    for e, name, _, _, _, v in rows:
        series.setdefault((e, name), []).append(v)
    for key, values in series.items():
        assert got[key]["count"] == len(values)
        for q, col in QUANTILES:
            assert got[key][col] == exact_index(values, q), (key, q)


def test_weighted_partials_give_the_same_readings(spark):
    rng = random.Random(3)
    rows = [(1, f"s{i % 4}", ["counter", "gauge", "histogram", "timer", "meter"][i % 5], i, i,
             float(rng.randint(1, 9)) * (1e6 if i % 5 == 3 else 1)) for i in range(500)]
    obs = observations(spark, rows)
    direct = instruments.readings(obs).drop("snapshot_ts")
    merged = instruments.readings_from_partials(instruments.reading_partials(obs).union(
        instruments.reading_partials(obs.limit(0))))
    cols = ["emitter_id", "raw_name", "kind", "count", "value", "quantiles"]
    assert sorted(map(str, direct.select(cols).collect())) == sorted(map(str, merged.select(cols).collect()))


def test_approximate_quantiles_stay_within_rank_bounds(spark):
    rng = np.random.default_rng(11)
    values = rng.lognormal(3, 1, 5000)
    obs = observations(spark, [(1, "t", "timer", i, i, float(v) * 1e9) for i, v in enumerate(values)])
    row = instruments.summaries(obs, approx=True).first()
    v = np.sort(values)
    n = len(v)
    assert row["count"] == n
    prev = -np.inf
    for q, col in QUANTILES:
        got = row[col]
        i = min(int(n * float(q)), n - 1)
        ranks = np.nonzero(np.isclose(v, got, rtol=1e-12, atol=0))[0]
        assert len(ranks) > 0
        assert min(abs(r - i) for r in ranks) <= 0.01 * n + 1
        assert got >= prev
        prev = got


def test_gauge_keeps_latest_value_even_nan(spark):
    obs = observations(spark, [(1, "g", "gauge", 10, 1, 5.0), (1, "g", "gauge", 20, 3, float("nan")),
                               (1, "g", "gauge", 20, 2, 7.0), (1, "g", "gauge", 15, 9, 1.0)])
    row = instruments.gauge_values(obs).first()
    assert np.isnan(row.value)


def test_meter_and_timer_names_and_units(spark):
    obs = observations(spark, [(1, "m", "meter", 1, 1, 2.0), (1, "m", "meter", 2, 2, 3.0),
                               (1, "t", "timer", 3, 3, 2e9)])
    out = {(r.name, r.type): r.value for r in instruments.export_instruments(instruments.readings(obs)).collect()
           if r.name in ("m_total", "t_count") or as_pairs(r.labels) == [("quantile", "0.5")]}
    assert out == {("m_total", "counter"): 5.0, ("t_count", "summary"): 1.0, ("t", "summary"): 2.0}


def test_readings_as_of_ignore_later_rows(spark):
    obs = observations(spark, [(1, "c", "counter", 10, 1, 1.0), (1, "c", "counter", 100, 2, 5.0)])
    from builders import at
    row = instruments.readings(obs, as_of=at(50)).first()
    assert (row.value, row["count"]) == (1.0, 1)
    assert row.snapshot_ts.timestamp() == at(50).timestamp()
