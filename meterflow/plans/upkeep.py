"""Upkeep of the stored raw table: pack months that lie in too many small
files, and take a bad late delivery back out.

Both write a month's new rows to a copy first, check it, and only then replace
the month's folder.  If a run stops while folders are being replaced, a month
may be missing from the table; :func:`restore_missing_months` puts it back
from the copy.  One job at a time may write to the table.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.operators.audit import with_marks
from meterflow.operators.silver import silver_trips
from meterflow.plans import pipeline
from meterflow.schemas import PARTITION_COLUMNS
from meterflow.sources.files import path_exists, read_trips, unsorted_writes

# Size of a well-packed data file.
TARGET_BYTES = 128 * 1024 * 1024

Month = tuple[str, str]


def month_files(trips: DataFrame) -> DataFrame:
    """Rows, data files and their bytes per month of a stored table.  Reads
    the files' row counts, but none of their columns."""
    files = (
        trips.select(*PARTITION_COLUMNS, "_metadata.file_path", "_metadata.file_size")
        .groupBy(*PARTITION_COLUMNS, "file_path", "file_size")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return files.groupBy(*PARTITION_COLUMNS).agg(
        F.sum("rows").alias("row_count"), F.count(F.lit(1)).alias("files"), F.sum("file_size").alias("bytes")
    )


def _by_month(counts: DataFrame) -> dict[Month, dict]:
    """One row per month, so bounded by the calendar."""
    return {(r.year, r.month): r.asDict() for r in counts.collect()}


def _write_month(trips: DataFrame, path: str, files: int, mode: str) -> None:
    """Write one month's rows in at most ``files`` files, without a shuffle or a sort."""
    with unsorted_writes(trips.sparkSession):
        (
            trips.coalesce(files)
            .write.mode(mode)
            .option("partitionOverwriteMode", "dynamic")
            .option("maxRecordsPerFile", 0)
            .partitionBy(*PARTITION_COLUMNS)
            .parquet(path)
        )


def _files_needed(size: int, target_bytes: int) -> int:
    return max(1, math.ceil(size / target_bytes))


def _replace_months(spark: SparkSession, path: str, copy: str, months: list[Month], target_bytes: int) -> None:
    """Put the copied rows of ``months`` in place of the table's."""
    copied = _by_month(month_files(read_trips(spark, copy).filter(pipeline.months_filter(months))))
    for (year, month), found in copied.items():
        _write_month(read_trips(spark, copy, year, month), path, _files_needed(found["bytes"], target_bytes), "overwrite")


def restore_missing_months(spark: SparkSession, path: str, copy: str, target_bytes: int = TARGET_BYTES) -> list[Month]:
    """Put back the months that a stopped run left out of the table at
    ``path``, from its ``copy``; months that are there stay as they are."""
    missing = sorted(set(pipeline.file_months(read_trips(spark, copy))) - set(pipeline.file_months(read_trips(spark, path))))
    if missing:
        _replace_months(spark, path, copy, missing, target_bytes)
    return missing


def compact_fragmented_months(spark: SparkSession, path: str, copy: str, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Rewrite the months of the raw table at ``path`` that lie in more than
    twice the files they need; the others keep their very files.

    A month needs a file per ``target_bytes``, rounded up.  ``copy`` is a new
    folder for the rewritten months.  Their row counts are compared with the
    table's before anything is replaced.  Returns each month's files before and
    after, and its rows as read back.
    """
    if path_exists(spark, copy):
        raise FileExistsError(f"{copy} is occupied")
    before = _by_month(month_files(read_trips(spark, path)))
    fragmented = [m for m, found in before.items() if found["files"] > 2 * _files_needed(found["bytes"], target_bytes)]
    for m in fragmented:
        _write_month(read_trips(spark, path, *m), copy, _files_needed(before[m]["bytes"], target_bytes), "append")
    if fragmented:
        copied = _by_month(month_files(read_trips(spark, copy)))
        wrong = [m for m in fragmented if m not in copied or copied[m]["row_count"] != before[m]["row_count"]]
        if wrong:
            raise RuntimeError(f"{copy} holds other row counts for {wrong}; {path} was not changed")
        _replace_months(spark, path, copy, fragmented, target_bytes)
    earlier = spark.createDataFrame(
        [(*m, found["files"], found["bytes"], m in fragmented) for m, found in before.items()],
        "year string, month string, files_before long, bytes_before long, rewritten boolean",
    )
    return earlier.join(month_files(read_trips(spark, path)), list(PARTITION_COLUMNS), "left").select(
        *PARTITION_COLUMNS,
        F.coalesce("row_count", F.lit(0)).alias("row_count"),
        "files_before",
        "bytes_before",
        F.coalesce("files", F.lit(0)).alias("files_after"),
        "rewritten",
    )


def _empty_months(spark: SparkSession, path: str, months: list[Month]) -> None:
    """Leave no rows in the folders of ``months``.  Replacing months by what
    they hold now does not reach a month that holds nothing any more."""
    for year, month in months:
        folder = f"{path.rstrip('/')}/year={year}/month={month}"
        if path_exists(spark, folder):
            columns = spark.read.parquet(folder).schema
            spark.createDataFrame([], columns).write.mode("overwrite").parquet(folder)


def _without(trips: DataFrame, added: DataFrame) -> DataFrame:
    """``trips`` that equal no row of ``added``, NULL being equal to NULL.

    Only trips that hash like an added row are shuffled and compared.
    """
    gone = added.select(*(F.col(c).alias(f"_{c}") for c in trips.columns)).distinct()
    equal = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in trips.columns]
    marked = with_marks(trips, added.select(F.xxhash64(*trips.columns).alias("_hash")), trips.columns)
    alike = marked.filter("_marked").select(*trips.columns).join(gone, equal, "left_anti")
    return marked.filter("not _marked").select(*trips.columns).unionByName(alike)


def withdraw_delivery(
    spark: SparkSession,
    bronze_path: str,
    added: DataFrame,
    zones: DataFrame,
    root: str,
    copy: str,
    target_bytes: int = TARGET_BYTES,
) -> DataFrame:
    """Take a merged delivery back out of the raw table and of the cleaned and
    summary tables under ``root``.

    ``added`` are the rows that the merge staged.  None of them equalled a
    landed row then, so every equal row in the table came with the delivery;
    rows that it only re-sent were not staged and stay.  Only months with staged
    rows are read and replaced.  A second run takes out nothing more, but
    refreshes those months again, in case the first stopped before that.
    ``copy`` is a new folder for the rows that stay.

    Returns the rows of each month before, taken out and found afterwards.
    """
    if path_exists(spark, copy):
        raise FileExistsError(f"{copy} is occupied")
    before = _by_month(month_files(read_trips(spark, bronze_path)))
    months = [m for m in pipeline.file_months(added) if m in before]
    pick = pipeline.months_filter(months)
    stays: dict[Month, dict] = {}
    if months:
        table = read_trips(spark, bronze_path).filter(pick)
        pipeline.write_months(_without(table, added), copy, "static", by_month=True)
        stays = _by_month(month_files(spark.read.schema(table.schema).parquet(copy)))
    taken = {m: before[m]["row_count"] - (stays[m]["row_count"] if m in stays else 0) for m in months}
    changed = [m for m in months if taken[m] and m in stays]
    if changed:
        _replace_months(spark, bronze_path, copy, changed, target_bytes)
    _empty_months(spark, bronze_path, [m for m in months if m not in stays])

    valid = set(pipeline.file_months(silver_trips(read_trips(spark, bronze_path).filter(pick)))) if months else set()
    pipeline.refresh_months(spark, bronze_path, zones, root, sorted(valid))
    for path in (pipeline.silver_path(root), *(pipeline.gold_root(root, name) for name in pipeline.GOLD_TABLES)):
        _empty_months(spark, path, [m for m in months if m not in valid])

    counted = spark.createDataFrame(
        [(*m, found["row_count"], taken.get(m, 0)) for m, found in before.items()],
        "year string, month string, merged_rows long, withdrawn_rows long",
    )

    def rows(table: DataFrame, name: str) -> DataFrame:
        return table.groupBy(*PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias(name))

    raw = rows(read_trips(spark, bronze_path), "remaining_rows")
    cleaned = rows(pipeline.read_silver(spark, root, pipeline.silver_schema(spark)), "remaining_valid_trips")
    keys = list(PARTITION_COLUMNS)
    return counted.join(raw, keys, "left").join(cleaned, keys, "left").na.fill(0, ["remaining_rows", "remaining_valid_trips"])
