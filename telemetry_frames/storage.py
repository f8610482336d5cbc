"""Where jobs write their tables, and how a table is replaced atomically.

Output goes under the shared folder the cluster names in
``spark.checkpoint.dir`` (read from the session). A session without one is
given a fresh folder only in local mode, where the local disk is the only
disk; on a cluster the setting is required.

Atomic replacement: a new version is written to its own folder, then a small
pointer file naming it is swapped in with a single file-system rename.
Readers follow the pointer, so they see the old or the new version, never a
half-written one. Superseded versions stay in place (readers may still
hold them); pruning them is left to the table's retention policy.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

POINTER = "_CURRENT"
#: Rows of a few numbers each that every executor can hold at once.
SMALL_ROWS = 1_000_000


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting a fresh local one only in local mode."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return sc.getCheckpointDir() or root
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="telemetry-frames-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def output_dir(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Folder for job output ``name`` derived from ``tables_dir`` (one per input folder)."""
    tag = hashlib.sha1(os.path.abspath(tables_dir).encode()).hexdigest()[:12]
    # Spark makes a new folder below the configured one for every application; output must outlive it.
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir") or checkpoint_root(spark)
    return f"{root.rstrip('/')}/telemetry_frames/{tag}/{name}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p, jvm


def _read_text(spark: SparkSession, path: str) -> str | None:
    fs, p, jvm = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        line = reader.readLine()
        return None if line is None else str(line)
    finally:
        stream.close()


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p, _ = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    """Folder of the table's current version, or None when it was never published."""
    name = _read_text(spark, f"{table_dir}/{POINTER}")
    return f"{table_dir}/{name}" if name else None


def version_tag(version_dir: str) -> str | None:
    """The tag a version was published with, or None."""
    parts = version_dir.rstrip("/").rsplit("/", 1)[-1].split("-")
    return parts[1] if len(parts) == 3 else None


def read_published(spark: SparkSession, table_dir: str, schema=None) -> DataFrame | None:
    version = current_version(spark, table_dir)
    if version is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(version)


def publish(df: DataFrame, table_dir: str, partition_by: tuple[str, ...] = (), tag: str | None = None) -> str:
    """Write ``df`` as a new version of the table and switch the pointer to it atomically.

    ``tag`` is kept in the version's folder name (``v-<tag>-<id>``), for metadata
    such as the last batch a merged state covers.
    """
    spark = df.sparkSession
    name = f"v-{tag}-{uuid.uuid4().hex}" if tag else f"v-{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{table_dir}/{name}")
    tmp = f"{table_dir}/.{POINTER}-{uuid.uuid4().hex}"
    _write_text(spark, tmp, name)
    fs, src, jvm = _fs(spark, tmp)
    dst = jvm.org.apache.hadoop.fs.Path(f"{table_dir}/{POINTER}")
    # FileContext.rename with OVERWRITE replaces the pointer in one step.
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(src.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    opts = jvm.org.apache.hadoop.fs.Options.Rename.values()
    overwrite = [o for o in opts if str(o) == "OVERWRITE"][0]
    gateway = spark.sparkContext._gateway
    arr = gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    arr[0] = overwrite
    fc.rename(src, dst, arr)
    return f"{table_dir}/{name}"


def overwrite(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Plain overwrite of a job's own output folder (a rerun replaces, never appends)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's checkpoint folder and continue from the stored copy.

    Cuts the lineage of an intermediate used by several branches of one job,
    so it is computed once; the stored copy survives lost executors.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_if_small(df: DataFrame, rows: int = SMALL_ROWS) -> DataFrame:
    """``df``, a stored frame of narrow rows, marked for broadcast joins if it has at most ``rows``.

    Spark doesn't know the size of a stored copy before it has shuffled the other side of a join.
    """
    return F.broadcast(df) if df.count() <= rows else df
