"""Stored tables: land raw trips, merge late deliveries, build and refresh
the cleaned and summary tables.

Layout under a root folder::

    bronze/                    raw trips
    silver_trips/              cleaned trips
    gold_<name>/               summary tables

All lie in ``year=/month=`` folders.  A late delivery touches few months; a
refresh replaces only their folders (dynamic partition overwrite).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.rules import DEFAULT_RULES, CleaningRules
from meterflow.operators import gold, quality
from meterflow.operators.audit import flag_present, rejected_reason_counts, rejected_trips
from meterflow.operators.silver import silver_trips
from meterflow.schemas import BRONZE_TRIPS, PARTITION_COLUMNS, ZONE_LOOKUP
from meterflow.sources.catalog import register_table, repair_partitions
from meterflow.sources.files import (
    is_complete,
    land_trips,
    path_exists,
    read_trips,
    unsorted_writes,
)

GOLD_TABLES = (
    "gold_monthly_performance",
    "gold_zone_performance",
    "gold_route_performance",
)


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts])


def unique_table_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


# Landing ---------------------------------------------------------------------

def land_bronze(
    spark: SparkSession,
    trips: DataFrame,
    path: str,
    table: str | None = None,
    mode: str = "errorifexists",
) -> DataFrame:
    """Land raw trips under ``year=/month=`` folders, register the folders
    as an external table, make every partition visible and read it back.

    An occupied ``path`` is refused unless ``mode="overwrite"``.
    """
    land_trips(trips, path, mode=mode)
    name = table or unique_table_name("bronze_trips")
    register_table(spark, name, path, keep=mode == "overwrite")
    repair_partitions(spark, name)
    return spark.table(name)


def months_filter(months: list[tuple[str, str]]):
    """A predicate on the partition columns selecting exactly ``months``;
    Spark turns it into partition pruning on a ``year=/month=`` layout."""
    if not months:
        return F.lit(False)
    return reduce(
        lambda a, b: a | b,
        [(F.col("year") == F.lit(y)) & (F.col("month") == F.lit(m)) for y, m in months],
    )


def file_months(df: DataFrame) -> list[tuple[str, str]]:
    """The distinct (year, month) pairs of ``df``; bounded by the calendar."""
    rows = df.select(*PARTITION_COLUMNS).distinct().collect()
    return sorted((r["year"], r["month"]) for r in rows)


# Late deliveries ---------------------------------------------------------------

@dataclass
class MergeReport:
    delivered_rows: int
    resent_rows: int
    added_rows: int
    months: list[tuple[str, str]] = field(default_factory=list)


def _append_copies_together(rows: DataFrame, path: str) -> None:
    """Append raw trips under ``year=/month=`` folders, equal rows in one file.
    Copies are counted before the shuffle and written out again after it."""
    copies = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))
    copies.select(*rows.columns, F.explode(F.sequence(F.lit(1), "_copies")).alias("_copy")).drop("_copy").write.mode(
        "append"
    ).option("maxRecordsPerFile", 0).partitionBy(*PARTITION_COLUMNS).parquet(path)


def merge_late_delivery(
    spark: SparkSession, bronze_path: str, late: DataFrame, staging: str
) -> MergeReport:
    """Append the rows of a conformed delivery that equal no landed row.

    Only the landed months the delivery names are read (partition pruning)
    to find re-sends.  New rows are first written to ``staging`` and then
    appended from there, so a failure before the append leaves the table as
    it was, and the append only adds files to the affected month folders.
    Running the merge again adds nothing, since every delivered row is then
    present.  If the append itself stops with only some files in place, running
    the merge again adds the rest: equal rows share a file, so either all copies
    of a row are there or none.
    """
    months = file_months(late)
    landed = read_trips(spark, bronze_path).filter(months_filter(months))
    flagged = flag_present(late, landed, flag="_resent")
    new_rows = flagged.filter(~F.col("_resent")).drop("_resent")
    new_rows.write.mode("errorifexists").parquet(staging)
    staged = spark.read.schema(late.schema).parquet(staging)
    # Every delivered row is either a re-send or staged, so the counts need
    # no second probe of the landed months.
    delivered = late.count()
    added = staged.count()
    added_months = file_months(staged) if added else []
    if added:
        _append_copies_together(staged, bronze_path)
    return MergeReport(int(delivered), int(delivered - added), int(added), added_months)


# Cleaned and summary tables ----------------------------------------------------

class ValidationError(RuntimeError):
    """The written cleaned table breaks a cleaning rule."""


def silver_path(root: str) -> str:
    return _join(root, "silver_trips")


def gold_root(root: str, name: str) -> str:
    return _join(root, name)


def _empty_trips(spark: SparkSession) -> DataFrame:
    return silver_trips(spark.createDataFrame([], BRONZE_TRIPS))


def read_gold(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A stored summary table, its months as text."""
    schema = getattr(gold, name)(_empty_trips(spark), *([] if name == GOLD_TABLES[0] else [spark.createDataFrame([], ZONE_LOOKUP)])).schema
    return spark.read.schema(schema).parquet(gold_root(root, name)).select(*schema.fieldNames())


def read_silver(spark: SparkSession, root: str, schema) -> DataFrame:
    df = spark.read.schema(schema).parquet(silver_path(root))
    return df.select(*schema.fieldNames())


def silver_schema(spark: SparkSession):
    return _empty_trips(spark).schema


@contextmanager
def summary_tables(silver: DataFrame, zones: DataFrame) -> Iterator[dict[str, DataFrame]]:
    """The three summary tables, from one scan of the cleaned trips."""
    totals = gold.trip_totals(silver).persist()
    try:
        yield {
            "gold_monthly_performance": gold.monthly_summary(totals),
            "gold_zone_performance": gold.zone_summary(totals, zones),
            "gold_route_performance": gold.route_summary(totals, zones),
        }
    finally:
        totals.unpersist()


def write_months(rows: DataFrame, path: str, overwrite: str, by_month: bool = False) -> None:
    """Write ``rows`` under their months, replacing the whole table
    (``overwrite="static"``) or only the months that occur (``"dynamic"``).

    Rows are shuffled to keep a month's files few.  ``by_month`` says that they
    come from a table that lies by month: what a task reads is then of few
    months already, and it writes them as they come.
    """
    spread = rows if by_month else rows.hint("rebalance", *PARTITION_COLUMNS)
    with unsorted_writes(rows.sparkSession):
        (
            spread.write.mode("overwrite")
            .option("partitionOverwriteMode", overwrite)
            .partitionBy(*PARTITION_COLUMNS)
            .parquet(path)
        )


@dataclass
class BuildReport:
    root: str
    validation: dict
    zone_uniqueness: dict
    skipped: list[str] = field(default_factory=list)


def build_gold_tables(
    spark: SparkSession,
    bronze: DataFrame,
    zones: DataFrame,
    root: str,
    mode: str = "errorifexists",
    rules: CleaningRules = DEFAULT_RULES,
    by_month: bool = False,
) -> BuildReport:
    """Write the cleaned table, validate it, then build the three summary
    tables from the written cleaned table.

    ``mode``: ``"errorifexists"`` refuses occupied targets, ``"overwrite"``
    rebuilds everything, ``"resume"``
    keeps each table whose write already committed and writes the rest, so
    a rerun after a stop finishes without duplicating rows.

    ``by_month`` says that ``bronze`` is read from ``year=/month=`` folders, so
    that its rows need no shuffle.
    """
    if mode not in ("errorifexists", "overwrite", "resume"):
        raise ValueError(f"unknown mode {mode}")
    skipped = []
    spath = silver_path(root)
    if mode == "errorifexists":
        for target in (spath, *(gold_root(root, name) for name in GOLD_TABLES)):
            if path_exists(spark, target):
                raise FileExistsError(f"{target} is occupied")
    silver_kept = mode == "resume" and is_complete(spark, spath)
    if silver_kept:
        skipped.append("silver_trips")
    else:
        write_months(silver_trips(bronze, rules), spath, "static", by_month)
    written = read_silver(spark, root, silver_schema(spark))
    validation = quality.silver_validation(written, rules).first().asDict()
    bad = {k: v for k, v in validation.items() if v}
    if bad:
        raise ValidationError(f"cleaned table breaks rules: {bad}")
    uniqueness = quality.zone_key_uniqueness(zones).first().asDict()

    with summary_tables(written, zones) as frames:
        for name, df in frames.items():
            # Summaries of an earlier cleaned table would be stale.
            if silver_kept and is_complete(spark, gold_root(root, name)):
                skipped.append(name)
            else:
                write_months(df, gold_root(root, name), "static")
    return BuildReport(root, validation, uniqueness, skipped)


def stored_table_counts(spark: SparkSession, root: str) -> DataFrame:
    """``(table_name, row_count)`` of the stored cleaned and summary tables,
    counted from the written files."""
    parts = [
        read_silver(spark, root, silver_schema(spark))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit("silver_trips").alias("table_name"), "row_count")
    ]
    for name in GOLD_TABLES:
        parts.append(
            read_gold(spark, root, name)
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(name).alias("table_name"), "row_count")
        )
    return reduce(DataFrame.unionByName, parts)


def refresh_months(
    spark: SparkSession,
    bronze_path: str,
    zones: DataFrame,
    root: str,
    months: list[tuple[str, str]],
    rules: CleaningRules = DEFAULT_RULES,
) -> None:
    """Rebuild the cleaned and summary tables for ``months`` only.

    Cleaned rows of those months are recomputed from the raw table, and the
    summaries from the new cleaned rows.  Both replace their months' folders;
    other months' files are not touched.  With no months nothing is written.
    """
    if not months:
        return
    pick = months_filter(months)
    fresh_silver = silver_trips(read_trips(spark, bronze_path).filter(pick), rules)
    write_months(fresh_silver, silver_path(root), "dynamic", by_month=True)
    written = read_silver(spark, root, silver_schema(spark)).filter(pick)
    with summary_tables(written, zones) as frames:
        for name, recomputed in frames.items():
            write_months(recomputed, gold_root(root, name), "dynamic")


def refresh_late_months(
    spark: SparkSession,
    bronze_path: str,
    late: DataFrame,
    zones: DataFrame,
    root: str,
    staging: str,
) -> MergeReport:
    """Merge a late delivery and refresh only the months it names.

    All of them are refreshed, not only those that gained rows: if an earlier
    run stopped between the merge and the refresh, its rows are already
    present and only the refresh is missing.
    """
    report = merge_late_delivery(spark, bronze_path, late, staging)
    refresh_months(spark, bronze_path, zones, root, file_months(late))
    return report


# Quarantine ----------------------------------------------------------------------

def quarantine_rejected(
    spark: SparkSession,
    bronze: DataFrame,
    path: str,
    mode: str = "errorifexists",
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Write every rejected raw trip, with reasons, partitioned by file month;
    return the rejected row count per reason, read from the written table."""
    rejected = rejected_trips(bronze, rules)
    (
        rejected.hint("rebalance", *PARTITION_COLUMNS)
        .write.mode(mode)
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(path)
    )
    return rejected_reason_counts(read_quarantine(spark, path, rejected.schema))


def read_quarantine(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
