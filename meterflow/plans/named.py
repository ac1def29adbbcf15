"""Tables that reports and dashboards read by name.

Each table is written under a folder of its own and registered in the
catalog.  The caller chooses the names, with a database or prefix if wanted.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.rules import DEFAULT_RULES, CleaningRules
from meterflow.operators import quality
from meterflow.operators.silver import silver_trips
from meterflow.plans.pipeline import GOLD_TABLES, ValidationError, summary_tables
from meterflow.schemas import PARTITION_COLUMNS
from meterflow.sources.files import refuse_occupied, write_table
from meterflow.sources.zone_csv import is_zone_line, zone_rows

TABLES = ("trips", "zone_lookup", "silver_trips", *GOLD_TABLES)


def store_silver(
    bronze: DataFrame, name: str, path: str, mode: str = "errorifexists", rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Store the cleaned trips by file month and check the written rows."""
    write_table(silver_trips(bronze, rules), name, path, PARTITION_COLUMNS, mode)
    written = bronze.sparkSession.table(name)
    bad = {k: v for k, v in quality.silver_validation(written, rules).first().asDict().items() if v}
    if bad:
        raise ValidationError(f"cleaned table breaks rules: {bad}")
    return written


def store_summary(summary: DataFrame, name: str, path: str, mode: str = "errorifexists") -> DataFrame:
    """Store a summary as one unpartitioned table."""
    write_table(summary, name, path, mode=mode)
    return summary.sparkSession.table(name)


@dataclass
class ZoneLoad:
    """The stored dictionary, the lines that gave no row, and IDs listed more
    than once with how often."""

    zones: DataFrame
    unread_lines: DataFrame
    repeated_ids: DataFrame


def load_zone_csv(lines: DataFrame, name: str, path: str, mode: str = "errorifexists") -> ZoneLoad:
    """Store the zones that a table of CSV lines lists."""
    zones = store_summary(zone_rows(lines), name, path, mode)
    repeated = zones.groupBy("locationid").agg(F.count(F.lit(1)).alias("listed")).where("listed > 1")
    return ZoneLoad(zones, lines.where(~is_zone_line()), repeated)


@dataclass
class PublishReport:
    names: dict[str, str]
    zone_uniqueness: dict
    unread_zone_lines: int


def publish(
    spark: SparkSession, trips: DataFrame, zone_lines: DataFrame, prefix: str, root: str, mode: str = "errorifexists"
) -> PublishReport:
    """Store the raw trips, the dictionary, the cleaned trips and the three
    summaries as tables named ``prefix`` and their own name.

    All names and folders are checked before anything is written; with
    ``mode="overwrite"`` rows are replaced.
    """
    names = {table: prefix + table for table in TABLES}
    paths = {table: f"{root.rstrip('/')}/{table}" for table in TABLES}
    if mode != "overwrite":
        for table in TABLES:
            refuse_occupied(spark, names[table], paths[table])
    write_table(trips, names["trips"], paths["trips"], PARTITION_COLUMNS, mode)
    loaded = load_zone_csv(zone_lines, names["zone_lookup"], paths["zone_lookup"], mode)
    silver = store_silver(spark.table(names["trips"]), names["silver_trips"], paths["silver_trips"], mode)
    with summary_tables(silver, loaded.zones) as summaries:
        for table, summary in summaries.items():
            store_summary(summary, names[table], paths[table], mode)
    return PublishReport(names, quality.zone_key_uniqueness(loaded.zones).first().asDict(), loaded.unread_lines.count())


def describe_tables(spark: SparkSession, names: dict[str, str]) -> DataFrame:
    """Rows, columns and partition columns of each table, read by its name."""
    parts = []
    for table, name in names.items():
        columns = spark.catalog.listColumns(name)
        texts = [
            F.array(*(F.lit(c.name) for c in some)).cast("array<string>").alias(alias)
            for alias, some in (("column_names", columns), ("partition_columns", [c for c in columns if c.isPartition]))
        ]
        count = spark.table(name).agg(F.count(F.lit(1)).alias("row_count"))
        parts.append(count.select(F.lit(table).alias("table_name"), "row_count", *texts))
    return reduce(DataFrame.unionByName, parts)
