"""JMX dump typing, naming, whitelisting and lower-casing."""

import math

from pyspark.sql import functions as F

from telemetry_frames.operators.jmx import apply_lowercasing, export_mbeans, latest_dump, whitelist_matches
from telemetry_frames.sources.ingest import ingest_mbean_dumps

from builders import as_pairs, mbeans


def test_documented_bean_examples(spark):
    raw = mbeans(spark, [
        (1, 0, "java.lang:type=Threading", "ThreadCount", "12"),
        (1, 0, "java.lang:type=GarbageCollector,name=Young", "CollectionCount", " 4 "),
        (1, 0, "java.lang:type=Memory", "Verbose", "false"),
        (1, 0, "java.lang:type=Runtime", "VmName", "text"),
        (1, 0, 'java.lang:type=MemoryPool,name="G1 Old Gen"', "Usage", "1.234567E+09"),
        (1, 0, "java.nio:type=BufferPool", "Count", "NaN"),
        (1, 0, "plain", "Up", "TRUE"),
        (1, 0, "x:type=Y", "Blank", None),
    ])
    out = ingest_mbean_dumps(raw)
    assert sorted((r.attribute, r.reason) for r in out.quarantine.collect()) == [("Blank", "null_value"),
                                                                                ("VmName", "not_numeric")]
    got = {r.name: (as_pairs(r.labels), r.value, r.type) for r in export_mbeans(out.clean).collect()}
    assert got["java_lang_Threading_ThreadCount"] == ([], 12.0, "untyped")
    assert got["java_lang_GarbageCollector_CollectionCount"] == ([("name", "Young")], 4.0, "untyped")
    assert got["java_lang_Memory_Verbose"] == ([], 0.0, "untyped")
    assert got["java_lang_MemoryPool_Usage"] == ([("name", "G1 Old Gen")], 1234567000.0, "untyped")
    assert math.isnan(got["java_nio_BufferPool_Count"][1])
    assert got["plain_Up"] == ([], 1.0, "untyped")


def test_repeated_dump_rows_count_once_greatest_wins(spark):
    raw = mbeans(spark, [(1, 0, "a:type=B", "C", "1"), (1, 0, "a:type=B", "C", "3"), (1, 0, "a:type=B", "C", "3"),
                         (1, 60, "a:type=B", "C", "5"), (2, 0, "a:type=B", "C", "7")])
    typed = ingest_mbean_dumps(raw).clean
    assert typed.count() == 3
    latest = {(r.emitter_id, r.value) for r in latest_dump(typed).collect()}
    assert latest == {(1, 5.0), (2, 7.0)}


def test_whitelist_globs_and_property_sets(spark):
    beans = spark.createDataFrame([
        ("c", "java.lang:type=GarbageCollector,name=Young", "java.lang", [("type", "GarbageCollector"), ("name", "Young")]),
        ("c", "java.lang:type=Threading", "java.lang", [("type", "Threading")]),
        ("c", "java.lang:type=Threading,x=1", "java.lang", [("type", "Threading"), ("x", "1")]),
        ("c", "kafka.consumer:type=F", "kafka.consumer", [("type", "F")]),
        ("c", "kafkaXconsumer:type=F", "kafkaXconsumer", [("type", "F")]),
    ], "config_path string, object_name string, domain string, properties array<struct<name:string,value:string>>")
    patterns = spark.createDataFrame([("c", "java.lang:type=GarbageCollector,*"), ("c", "java.lang:type=Threading"),
                                      ("c", "kafka.consum?r:*")], "config_path string, pattern string")
    got = sorted(r.object_name for r in whitelist_matches(beans, patterns).collect())
    assert got == ["java.lang:type=GarbageCollector,name=Young", "java.lang:type=Threading", "kafka.consumer:type=F"]


def test_lowercasing_switches(spark):
    df = spark.createDataFrame([("Fam_A", "Fam_A", "Fam_A", [("Name", "V")])],
                               "source_name string, family string, name string, "
                               "labels array<struct<name:string,value:string>>")
    r = apply_lowercasing(df, True, False).first()
    assert (r.family, r.name, r.source_name, as_pairs(r.labels)) == ("fam_a", "fam_a", "fam_a", [("Name", "V")])
    r = apply_lowercasing(df, F.lit(False), F.lit(True)).first()
    assert (r.family, as_pairs(r.labels)) == ("Fam_A", [("name", "V")])


def test_export_with_a_literal_whitelist(spark):
    raw = mbeans(spark, [(1, 0, "java.lang:type=Threading", "ThreadCount", "12"),
                         (1, 0, "kafka.x:type=Y", "Lag", "3")])
    out = export_mbeans(ingest_mbean_dumps(raw).clean, whitelist=["java.lang:*"])
    assert [r.name for r in out.collect()] == ["java_lang_Threading_ThreadCount"]
