"""Whitelist parsing, name counts, and streams over tables of many files."""

from telemetry_frames.operators.diagnostics import series_count_approx
from telemetry_frames.sources.config import parse_jmx_configs


def whitelist(spark, body):
    return parse_jmx_configs(spark.createDataFrame([("a.yml", body)], "config_path string, body string")).first().whitelist


def test_comments_and_blank_lines_do_not_end_a_block_list(spark):
    body = "whitelistObjectNames:\n  - a:*\n  # between\n\n  - \"b:type=x,name=y\"  # after\nlowercaseOutputName: true\n"
    assert whitelist(spark, body) == ["a:*", "b:type=x,name=y"]


def test_quoted_items_of_a_flow_list_keep_their_commas(spark):
    assert whitelist(spark, 'whitelistObjectNames: ["a:type=x,name=y", b:*, \'c:k=[1],l=2\']\n') == ["a:type=x,name=y", "b:*", "c:k=[1],l=2"]
    assert whitelist(spark, "whitelistObjectNames: []\n") == []


def test_names_are_counted_exactly_for_jobs_of_any_size(spark):
    rows = [(1, f"n{i}") for i in range(500)] * 2 + [(2, "n0"), (2, "m"), (3, "x")]
    found = series_count_approx(spark.createDataFrame(rows, "emitter_id long, raw_name string"),
                                spark.createDataFrame([(1, "big"), (2, "big")], "emitter_id long, job string"))
    assert {tuple(r) for r in found.collect()} == {("big", 501, 2), ("unknown", 1, 1)}
