"""Path-based readers and writers.

Raw trips are Parquet partitioned as ``year=YYYY/month=MM`` folders, read with
a declared schema so the partition values stay text.  Writers refuse an
occupied target unless ``mode="overwrite"`` is asked for, so a rerun never
silently doubles a table.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterflow.schemas import BRONZE_TRIPS, PARTITION_COLUMNS, ZONE_LOOKUP
from meterflow.sources.zone_csv import zone_rows


# Months of which a task keeps a file open; if it meets more, it sorts the rest.
OPEN_MONTHS = 64


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Let tasks write several months side by side.

    Otherwise a task sorts all its rows by month before it writes the first,
    and so holds them in memory or spills them.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, OPEN_MONTHS)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def read_trips(
    spark: SparkSession,
    path: str,
    year: str | None = None,
    month: str | None = None,
    schema: StructType = BRONZE_TRIPS,
) -> DataFrame:
    """Scan raw trips, optionally one file month only.

    ``year`` and ``month`` are compared as text with the partition columns,
    so on a ``year=/month=`` layout Spark lists and reads only that folder
    (``PartitionFilters`` in the plan).
    """
    df = spark.read.schema(schema).parquet(path)
    if year is not None:
        df = df.filter(F.col("year") == F.lit(str(year)))
    if month is not None:
        df = df.filter(F.col("month") == F.lit(str(month)))
    return df


def read_zones(spark: SparkSession, path: str) -> DataFrame:
    """Scan the zone dictionary stored as Parquet, values as stored."""
    return spark.read.schema(ZONE_LOOKUP).parquet(path)


def read_zone_csv(spark: SparkSession, path: str, keep_quotes: bool = True) -> DataFrame:
    """Scan the zone dictionary from its CSV form.

    With ``keep_quotes`` text keeps its surrounding double quotes, as the
    hand-kept file holds them.
    """
    return zone_rows(spark.read.text(path), "value", keep_quotes)


def land_trips(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write raw trips as Parquet under ``year=/month=`` folders.

    The ``rebalance`` hint spreads each month over several writer tasks
    instead of one task per month, while keeping files per folder few.
    """
    with unsorted_writes(df.sparkSession):
        (
            df.hint("rebalance", *PARTITION_COLUMNS)
            .write.mode(mode)
            .partitionBy(*PARTITION_COLUMNS)
            .parquet(path)
        )


def refuse_occupied(spark: SparkSession, name: str, path: str) -> None:
    """Raise if a table called ``name`` or anything at ``path`` exists."""
    if spark.catalog.tableExists(name):
        raise FileExistsError(f"table {name} exists")
    if path_exists(spark, path):
        raise FileExistsError(f"{path} is occupied")


def write_table(
    df: DataFrame,
    name: str,
    path: str,
    partition_by: tuple[str, ...] | list[str] = (),
    mode: str = "errorifexists",
) -> None:
    """Create a named external Parquet table at ``path`` from ``df``.

    ``mode="errorifexists"`` (the default) refuses an existing table or a
    non-empty location; ``"overwrite"`` replaces it.
    """
    if mode == "errorifexists":
        refuse_occupied(df.sparkSession, name, path)
    writer = df
    if partition_by:
        writer = writer.hint("rebalance", *partition_by)
    w = writer.write.format("parquet").mode(mode).option("path", path)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.saveAsTable(name)


def compact(
    spark: SparkSession,
    src: str,
    dst: str,
    target_rows_per_file: int = 5_000_000,
    schema: StructType = BRONZE_TRIPS,
) -> dict:
    """Rewrite landed trips at ``src`` as fewer, larger files at ``dst``.

    Rows are spread per partition with ``rebalance`` (AQE sizes the output
    partitions), and each writer file holds at most ``target_rows_per_file``
    rows.  Row counts per (year, month) are compared before the caller
    switches readers to ``dst``; a mismatch raises and ``dst`` is left for
    inspection.
    """
    source = read_trips(spark, src, schema=schema)
    (
        source.hint("rebalance", *PARTITION_COLUMNS)
        .write.mode("errorifexists")
        .option("maxRecordsPerFile", target_rows_per_file)
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(dst)
    )
    before = source.groupBy(*PARTITION_COLUMNS).count()
    after = read_trips(spark, dst, schema=schema).groupBy(*PARTITION_COLUMNS).count()
    diff = before.join(after, list(PARTITION_COLUMNS), "full_outer").filter(
        ~before["count"].eqNullSafe(after["count"])
    )
    bad = diff.limit(1).count()
    if bad:
        raise RuntimeError(f"compaction of {src} changed row counts; {dst} not switched")
    return {"source": src, "target": dst}


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints and scratch tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint
    folder).  Only a local session without one gets a fresh temporary
    folder, which is then set as its checkpoint folder; a cluster session
    must name a shared one.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")
    local = tempfile.mkdtemp(prefix="meterflow-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the session's checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` committed (its ``_SUCCESS`` marker)."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def count_files(spark: SparkSession, path: str, suffix: str = ".parquet") -> int:
    """Data files under ``path``, recursively."""
    fs, p = _fs(spark, path)
    it = fs.listFiles(p, True)
    n = 0
    while it.hasNext():
        if it.next().getPath().getName().endswith(suffix):
            n += 1
    return n
