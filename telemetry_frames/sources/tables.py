"""Reading the telemetry tables with their declared schemas."""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from telemetry_frames.schema import TABLE_SCHEMAS


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with the table's declared schema.

    No inference: the schema is fixed, so column pruning and filter pushdown
    reach the Parquet scan.
    """
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(os.path.join(tables_dir, f"{name}.parquet"))


class Tables:
    """Lazily read telemetry tables of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @cached_property
    def emitters(self) -> DataFrame:
        return self._read("emitters")

    @cached_property
    def observations(self) -> DataFrame:
        return self._read("observations")

    @cached_property
    def mbeans(self) -> DataFrame:
        return self._read("mbeans")

    @cached_property
    def sink_properties(self) -> DataFrame:
        return self._read("sink_properties")

    @cached_property
    def jmx_configs(self) -> DataFrame:
        return self._read("jmx_configs")

    @cached_property
    def collector_log(self) -> DataFrame:
        return self._read("collector_log")

    @cached_property
    def published_series(self) -> DataFrame:
        return self._read("published_series")

    @cached_property
    def push_log(self) -> DataFrame:
        return self._read("push_log")
