"""Plan properties: pushdown, pruning, no Python in the hot path, no single-partition steps."""

import pytest

from telemetry_frames.plans import jobs


def physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["counter_totals", "histogram_summaries", "periodic_snapshots",
                                  "report_counters", "dedupe_families", "late_observations"])
def test_no_python_udfs_or_single_partition_steps(spark, sf001, name):
    plan = physical(getattr(jobs, name)(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "SinglePartition" not in plan


def test_scans_read_only_needed_columns_and_push_filters(spark, sf001):
    plan = physical(jobs.sanitize_names(spark, sf001))
    assert "ReadSchema: struct<raw_name:string>" in plan
    plan = physical(jobs.emitter_roles(spark, sf001))
    assert "ReadSchema: struct<emitter_id:bigint,app_id:string,executor_id:string>" in plan
    plan = physical(jobs.resolve_sink_options(spark, sf001))
    assert "PushedFilters: [IsNotNull(prop_key)]" in plan
    assert "ReadSchema: struct<prop_id:bigint,app_id:string,line_no:int,prop_key:string,prop_value:string>" in plan


def test_time_cut_applies_after_redelivery_removal(spark, sf001):
    # Copies of one observation may differ, so the cut must not move below the deduplication.
    plan = physical(jobs.readings_as_of(spark, sf001))
    scans = [line for line in plan.split("\n") if "Scan parquet" in line]
    assert scans and not any("LessThanOrEqual(ts" in s for s in scans)


def test_redelivery_removal_limits_groups_before_the_shuffle(spark, sf001):
    # Each map task keeps one row per observation, so a hot group of copies never reaches one task whole.
    import re

    plan = physical(jobs.counter_totals(spark, sf001))
    parts = re.split(r"Exchange hashpartitioning\(emitter_id#\d+L, seq#\d+L", plan)
    assert len(parts) == 2
    below_exchange = parts[1].split("\n")[1]
    assert "WindowGroupLimit" in below_exchange and "Partial" in below_exchange
