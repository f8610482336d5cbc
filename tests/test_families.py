"""Family deduplication, nesting, selection and lookups."""

from pyspark.sql import functions as F

from telemetry_frames.operators import families, instruments
from telemetry_frames.operators.decorate import set_help, stamp_time

from builders import as_pairs, emitters, observations


def collected(spark, obs_rows):
    exported = instruments.export_instruments(instruments.readings(observations(spark, obs_rows)))
    samples = stamp_time(set_help(exported), enabled=False)
    return families.combine_collectors(samples, None)


def test_colliding_counters_leave_one_family(spark):
    rows = [(1, "hive_.counter", "counter", 1, 1, 20.0), (1, "hive_.counter", "counter", 2, 2, 30.0),
            (1, "hive..counter", "counter", 3, 3, 40.0), (1, "hive..counter", "counter", 4, 4, 50.0)]
    out = families.dedupe_families(collected(spark, rows)).collect()
    assert [(r.family, r.type, r.source_name, r.value) for r in out] == [("hive__counter", "gauge", "hive_.counter",
                                                                          50.0)]


def test_colliding_summaries_keep_all_seven_samples(spark):
    rows = [(1, "h.x", "histogram", i, i, float(i)) for i in range(5)] + \
           [(1, "h-x", "histogram", 10 + i, 10 + i, float(i)) for i in range(3)]
    out = families.dedupe_families(collected(spark, rows)).collect()
    assert len(out) == 7 and {r.source_name for r in out} == {"h.x"}


def test_same_name_with_two_types_and_on_two_emitters_survive(spark):
    rows = [(1, "a.b", "counter", 1, 1, 1.0), (1, "a-b", "histogram", 2, 2, 2.0),
            (2, "a.b", "counter", 3, 3, 3.0), (3, "a-b", "counter", 4, 4, 4.0)]
    out = families.dedupe_families(collected(spark, rows))
    got = sorted((r.emitter_id, r.type) for r in out.select("emitter_id", "type").distinct().collect())
    assert got == [(1, "gauge"), (1, "summary"), (2, "gauge"), (3, "gauge")]


def test_dedupe_is_idempotent_and_independent_of_partitioning(spark):
    rows = [(e, f"m{i % 3}.{'x' if i % 2 else 'y'}", "histogram" if i % 4 == 0 else "counter", i, i, float(i))
            for e in (1, 2) for i in range(40)]
    df = collected(spark, rows)
    once = families.dedupe_families(df)
    twice = families.dedupe_families(once)
    shuffled = families.dedupe_families(df.repartition(5).orderBy(F.rand(1)))
    key = sorted(map(str, once.collect()))
    assert key == sorted(map(str, twice.collect())) == sorted(map(str, shuffled.collect()))


def test_nesting_then_flattening_gives_the_rows_back(spark):
    rows = [(1, "h", "histogram", i, i, float(i)) for i in range(6)] + [(1, "c", "counter", 9, 9, 2.0)]
    deduped = families.dedupe_families(collected(spark, rows))
    nested = families.nest_families(deduped)
    h = [r for r in nested.collect() if r.family == "h"][0]
    names = [(s.name, as_pairs(s.labels)) for s in h.samples]
    assert names == sorted(names)
    flat = families.flatten_families(nested).drop("sample_ord")
    assert sorted(map(str, flat.collect())) == sorted(map(str, deduped.drop("collector").collect()))


def samples(spark, rows):
    """rows: (emitter_id, collector_ord, source_name, family, type, name, value)."""
    schema = ("emitter_id bigint, collector string, collector_ord int, source_name string, family string, "
              "type string, help string, name string, labels array<struct<name:string,value:string>>, "
              "value double, timestamp_ms bigint")
    return spark.createDataFrame([(e, "dropwizard" if o == 1 else "jmx", o, src, fam, typ, "h", name, [], v, None)
                                  for e, o, src, fam, typ, name, v in rows], schema)


def test_select_names_runs_before_deduplication(spark):
    df = samples(spark, [(1, 1, "s1", "f", "gauge", "keep", 1.0), (1, 1, "s2", "f", "gauge", "other", 2.0),
                         (1, 2, "j", "g", "untyped", "g", 3.0)])
    assert [(r.source_name, r.value) for r in families.dedupe_families(df).filter("family = 'f'").collect()] == \
        [("s2", 2.0)]
    picked = families.select_names(df, ["keep"])
    assert [(r.source_name, r.name, r.value) for r in picked.collect()] == [("s1", "keep", 1.0)]
    assert families.select_names(df, []).count() == families.dedupe_families(df).count() == 2


def test_later_collector_wins_whole_families(spark):
    df = samples(spark, [(1, 1, "z", "f", "gauge", "f", 1.0), (1, 2, "a", "f", "gauge", "f", 2.0),
                         (1, 2, "a", "f", "gauge", "f", 2.5)])
    assert sorted(r.value for r in families.dedupe_families(df).collect()) == [2.0, 2.5]


def test_sample_value_bypasses_deduplication(spark):
    rows = [(1, "a.b", "counter", 1, 1, 1.0), (1, "a-b", "counter", 2, 2, 2.0), (2, "x", "counter", 3, 3, 3.0)]
    df = collected(spark, rows)
    who = emitters(spark, [(1, None, "app", None, "1", None), (2, None, "app", None, "2", None),
                           (3, None, None, None, None, None)])
    got = {r.emitter_id: r.value for r in families.sample_value(df, who, "a_b").collect()}
    assert got == {1: 2.0, 2: None, 3: None}
