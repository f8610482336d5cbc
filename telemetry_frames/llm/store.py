"""Intermediate tables of jobs with many steps."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from telemetry_frames.storage import checkpoint_root

#: Settings while a table is written: shuffle files go when it is done, and tasks hand texts to Python in small batches. Neither changes results.
_WRITING = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet under the session's shared checkpoint folder, and read from there.

    Later steps then start from the stored rows, also after executors are lost. Parquet takes a fraction of a plain
    checkpoint's space, and the shuffle files behind the table are given up as soon as it is written.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/steps/{uuid.uuid4().hex}"
    before = {name: spark.conf.get(name) for name in _WRITING}
    try:
        for name, value in _WRITING.items():
            spark.conf.set(name, value)
        df.write.parquet(path)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    return spark.read.schema(df.schema).parquet(path)
