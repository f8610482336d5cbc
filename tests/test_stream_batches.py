"""Streams fed batch by batch: late copies, empty reports and dumps without usable values."""

import tempfile

from telemetry_frames.operators.snapshots import periodic_snapshots
from telemetry_frames.sources.ingest import ingest_mbean_dumps, ingest_observations
from telemetry_frames.streaming.dumps import DumpStream
from telemetry_frames.streaming.snapshots import SnapshotStream

from builders import emitters, mbeans, observations
from frames import spark_rows


def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_the_greatest_copy_of_a_dump_value_wins_in_any_batch(spark):
    rows = [(1, 0, "a:x=1", "n", "5"), (1, 0, "a:x=1", "n", "7"), (1, 0, "a:x=1", "n", "text"), (1, 0, "a:x=1", "n", "6"), (2, 0, "a:x=1", "n", "NaN"),
            (2, 0, "a:x=1", "n", "9"), (2, 5, "b", "m", None), (2, 5, "b", "m", " true ")]
    want = spark_rows(ingest_mbean_dumps(mbeans(spark, rows)).clean)
    for split in (1, 3):
        state = folder()
        for batch in range(0, len(rows), split):
            for _ in range(2):
                DumpStream(state, compact_every=3).process(mbeans(spark, rows[batch:batch + split]), batch // split)
        assert spark_rows(DumpStream(state).result(spark)) == want


def test_a_quiet_series_costs_one_stored_row_and_still_has_every_period(spark):
    # The second batch brings a late row for the quiet counter and two more hours of the busy one.
    first = [(1, "quiet", "counter", 0, 0, 1.0), (1, "quiet", "counter", 500, 1, 2.0), (1, "busy", "gauge", 7200, 2, 5.0)]
    second = [(1, "quiet", "counter", 250, 3, 4.0), (1, "busy", "gauge", 14400, 4, 6.0)]
    stream = SnapshotStream(folder())
    for number, rows in enumerate((first, second, [])):
        stream.process(observations(spark, rows), number)
    want = periodic_snapshots(ingest_observations(observations(spark, first + second)).clean)
    assert want.count() > 2000
    assert spark_rows(stream.result(spark)) == spark_rows(want, stream.result(spark).columns)
    assert spark.read.parquet(stream.output).count() < 10
