"""Atomic replacement of a published table."""

import subprocess
import sys
import tempfile

from telemetry_frames import storage


def test_publish_switches_readers_to_the_new_version(spark):
    table = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"
    assert storage.read_published(spark, table) is None
    first = storage.publish(spark.createDataFrame([(1,)], "x int"), table, tag="7")
    assert storage.version_tag(first) == "7"
    assert [r.x for r in storage.read_published(spark, table).collect()] == [1]
    second = storage.publish(spark.createDataFrame([(2,), (3,)], "x int"), table)
    assert second != first and storage.version_tag(second) is None
    assert sorted(r.x for r in storage.read_published(spark, table).collect()) == [2, 3]
    # The superseded version is still readable by anyone who holds it.
    assert [r.x for r in spark.read.parquet(first).collect()] == [1]


def test_output_stays_in_place_for_the_next_application(tmp_path):
    script = (
        "from pyspark.sql import SparkSession\n"
        "from telemetry_frames.storage import output_dir\n"
        "spark = (SparkSession.builder.master('local[1]').config('spark.ui.enabled', 'false')\n"
        f"         .config('spark.checkpoint.dir', 'file://{tmp_path}').getOrCreate())\n"
        "print('FOLDER', output_dir(spark, '/tables', 'streams/report'))\n")
    runs = [subprocess.run([sys.executable, "-c", script], capture_output=True, text=True, timeout=120) for _ in range(2)]
    first, second = (run.stdout.rpartition("FOLDER ")[2].strip() for run in runs)
    assert first == second and first.startswith(f"file://{tmp_path}/telemetry_frames/")
