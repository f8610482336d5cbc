"""Name cleaning, renaming and label-text rules."""

import pytest
from pyspark.sql import functions as F

from telemetry_frames.functions.labels import (keep_last_by_name, labels_text, merge_labels, parse_label_pairs,
                                               parse_label_text)
from telemetry_frames.functions.names import rename, sanitize_name

from builders import as_pairs


def one(spark, col, data, schema="s string"):
    return spark.createDataFrame([(d,) for d in data], schema).select(col.alias("r")).collect()


def test_sanitize_replaces_each_code_point_without_collapsing(spark):
    data = ["test-metric-sample1", "hive_.counter", "hive..counter", "a b", "9lives", "é€", "x:y", "a😀b"]
    got = [r.r for r in one(spark, sanitize_name(F.col("s")), data)]
    assert got == ["test_metric_sample1", "hive__counter", "hive__counter", "a_b", "_lives", "__", "x:y", "a_b"]


def test_sanitize_is_idempotent_and_keeps_length(spark):
    data = ["app.driver.events-click", "1.2.3", "ünï çødé", "<weird>name", "streaming query 42"]
    df = spark.createDataFrame([(d,) for d in data], "s string")
    once = df.select(sanitize_name(F.col("s")).alias("a"))
    rows = once.select("a", sanitize_name(F.col("a")).alias("b")).collect()
    for src, r in zip(data, rows):
        assert r.a == r.b
        assert len(r.a) == len(src)
        assert r.a[0].isalpha() or r.a[0] in "_:"


def test_rename_replaces_whole_match_and_accepts_braced_groups(spark):
    data = ["app_driver_events", "executor_x", "test_metric_sample2_count"]
    dollar = [r.r for r in one(spark, rename(F.col("s"), "(.*driver_)(.+)", "$2"), data)]
    braced = [r.r for r in one(spark, rename(F.col("s"), "(.*driver_)(.+)", "${2}"), data)]
    assert dollar == braced == ["events", "executor_x", "test_metric_sample2_count"]
    digits = [r.r for r in one(spark, rename(F.col("s"), r"(\d+)", "__$1__"), ["test_metric_sample1"])]
    assert digits == ["test_metric_sample__1__"]


def test_rename_treats_family_and_sample_names_separately(spark):
    # An end-anchored pattern renames the family but not its _count sample.
    got = [r.r for r in one(spark, rename(F.col("s"), "sample2$", "renamed"),
                            ["test_metric_sample2", "test_metric_sample2_count"])]
    assert got == ["test_metric_renamed", "test_metric_sample2_count"]


LABEL_CASES = [
    ("a=1,b=22", True, [("a", "1"), ("b", "22")]),
    ("a=1, b=2", True, [("a", "1"), ("_b", "2")]),
    ("a = 1", True, [("a_", "1")]),
    ("a=b=c", True, [("a_b", "c")]),
    ("a=", True, [("a", "")]),
    ("a=1,", True, [("a", "1")]),
    ("a=1,a=2", True, [("a", "2")]),
    ("a=1,b=2,a=3", True, [("b", "2"), ("a", "3")]),
    (None, True, []),
    (",", True, []),
    (",,,", True, []),
    ("a", False, None),
    ("=1", False, None),
    ("a=1,,b=2", False, None),
    ("", False, None),
]


def test_parse_label_text_follows_the_option_rules(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in LABEL_CASES], "t string")
    rows = df.select(parse_label_text(F.col("t")).alias("p")).collect()
    for (text, ok, pairs), row in zip(LABEL_CASES, rows):
        assert row.p.ok is ok, text
        assert as_pairs(row.p.labels) == pairs, text


def test_driver_side_label_parse_agrees(spark):
    for text, ok, pairs in LABEL_CASES:
        if ok:
            assert parse_label_pairs(text) == pairs
        else:
            with pytest.raises(ValueError):
                parse_label_pairs(text)


def test_merge_replaces_named_entries_and_appends(spark):
    df = spark.createDataFrame([(1,)], "x int")
    base = F.array(*[F.struct(F.lit(k).alias("name"), F.lit(v).alias("value"))
                     for k, v in [("role", "driver"), ("app_name", "a"), ("instance", "i")]])
    extra = F.array(*[F.struct(F.lit(k).alias("name"), F.lit(v).alias("value"))
                      for k, v in [("instance", "custom"), ("x", "1")]])
    row = df.select(merge_labels(base, extra).alias("m")).first()
    assert as_pairs(row.m) == [("role", "driver"), ("app_name", "a"), ("instance", "custom"), ("x", "1")]
    dup = F.array(*[F.struct(F.lit(k).alias("name"), F.lit(v).alias("value"))
                    for k, v in [("a", "1"), ("b", "2"), ("a", "3")]])
    assert as_pairs(df.select(keep_last_by_name(dup).alias("m")).first().m) == [("b", "2"), ("a", "3")]


def test_labels_text_escapes_values(spark):
    df = spark.createDataFrame([(1,)], "x int")
    arr = F.array(F.struct(F.lit("k").alias("name"), F.lit('a"b\\c\nd').alias("value")),
                  F.struct(F.lit("e").alias("name"), F.lit("").alias("value")))
    assert df.select(labels_text(arr).alias("t")).first().t == '{k="a\\"b\\\\c\\nd",e=""}'
    empty = F.array().cast("array<struct<name:string,value:string>>")
    assert df.select(labels_text(empty).alias("t")).first().t == "{}"
