"""Name landed folders as catalog tables and make their partitions visible."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterflow.schemas import BRONZE_TRIPS, PARTITION_COLUMNS


def _ident(name: str) -> str:
    return ".".join("`" + p.replace("`", "``") + "`" for p in name.split("."))


def _plain(path: str) -> str:
    """A path without the local scheme, for comparing two spellings."""
    return re.sub(r"^file:/+", "/", path).rstrip("/")


def register_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType = BRONZE_TRIPS,
    fmt: str = "parquet",
    partition_by: tuple[str, ...] = PARTITION_COLUMNS,
    keep: bool = False,
) -> None:
    """Register existing files at ``path`` as an external table.

    No file is read or rewritten.  A partitioned table starts with no
    partitions in the catalog; :func:`repair_partitions` adds them.  With
    ``keep`` a table of that name may exist if it lies at ``path`` too.
    """
    if keep and spark.catalog.tableExists(name):
        details = spark.sql(f"DESCRIBE TABLE EXTENDED {_ident(name)}").where("col_name = 'Location'").first()
        if details is None or _plain(details.data_type) != _plain(path):
            raise FileExistsError(f"table {name} exists and does not lie at {path}")
        return
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parts = ""
    if partition_by:
        parts = " PARTITIONED BY (" + ", ".join(f"`{c}`" for c in partition_by) + ")"
    location = path.replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE {_ident(name)} ({cols}) USING {fmt}{parts} LOCATION '{location}'"
    )


def repair_partitions(spark: SparkSession, name: str) -> None:
    """Make the catalog list exactly the partition folders under the table's
    location."""
    spark.sql(f"MSCK REPAIR TABLE {_ident(name)} SYNC PARTITIONS")
    spark.catalog.refreshTable(name)


def partition_counts(df: DataFrame, keys: tuple[str, ...] = PARTITION_COLUMNS) -> DataFrame:
    """Rows per partition, in key order."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("trip_count"))
        .orderBy(*[F.asc_nulls_last(k) for k in keys])
    )
