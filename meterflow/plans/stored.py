"""Jobs that write tables, over a folder of input tables.

Each job lands what it needs in a fresh folder under the session's shared
checkpoint folder (``spark.checkpoint.dir``), runs the stored pipeline, and
returns what it reads back, so the result comes from the written files.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from meterflow.operators import earnings, forecast, gold, waits, zone_periods
from meterflow.plans import named, pipeline
from meterflow.plans.tables import bronze, late, silver, table_path, zone_lines, zones
from meterflow.schemas import BRONZE_TRIPS
from meterflow.sources.files import compact, fresh_dir, read_trips
from meterflow.sources.catalog import partition_counts

log = logging.getLogger(__name__)


def _landed(spark: SparkSession, folder: str) -> tuple[str, DataFrame]:
    path = fresh_dir(spark, "bronze")
    table = pipeline.land_bronze(spark, bronze(spark, folder), path)
    return path, table


def land_bronze_trips(spark: SparkSession, folder: str) -> DataFrame:
    return _landed(spark, folder)[1].select(*BRONZE_TRIPS.fieldNames())


def repair_trip_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Register freshly landed folders and list the partitions the repair
    made visible, with their row counts."""
    return partition_counts(_landed(spark, folder)[1])


def read_trip_month(
    spark: SparkSession, folder: str, year: str = "2016", month: str = "01"
) -> DataFrame:
    """One file month; on a ``year=/month=`` layout only its folder is read."""
    return read_trips(spark, table_path(folder, "trips"), year=year, month=month)


def compact_trip_files(spark: SparkSession, folder: str) -> DataFrame:
    src, _ = _landed(spark, folder)
    dst = fresh_dir(spark, "bronze-compacted")
    compact(spark, src, dst)
    return read_trips(spark, dst)


def merge_late_delivery(spark: SparkSession, folder: str) -> DataFrame:
    path, _ = _landed(spark, folder)
    pipeline.merge_late_delivery(spark, path, late(spark, folder), fresh_dir(spark, "staging"))
    return read_trips(spark, path)


def rejected_trips_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    path = fresh_dir(spark, "quarantine")
    b = bronze(spark, folder)
    pipeline.quarantine_rejected(spark, b, path)
    from meterflow.operators.audit import rejected_trips

    return pipeline.read_quarantine(spark, path, rejected_trips(b).schema)


def silver_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned trips, read back by name from their stored table."""
    return named.store_silver(bronze(spark, folder), pipeline.unique_table_name("silver_trips"), fresh_dir(spark, "silver"))


def _summary(spark: SparkSession, summary: DataFrame, name: str) -> DataFrame:
    return named.store_summary(summary, pipeline.unique_table_name(name), fresh_dir(spark, name))


def gold_monthly_performance(spark: SparkSession, folder: str) -> DataFrame:
    return _summary(spark, gold.gold_monthly_performance(silver(spark, folder)), "gold_monthly")


def gold_zone_performance(spark: SparkSession, folder: str) -> DataFrame:
    return _summary(spark, gold.gold_zone_performance(silver(spark, folder), zones(spark, folder)), "gold_zones")


def gold_route_performance(spark: SparkSession, folder: str) -> DataFrame:
    return _summary(spark, gold.gold_route_performance(silver(spark, folder), zones(spark, folder)), "gold_routes")


def load_zone_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The dictionary file as a stored table."""
    name = pipeline.unique_table_name("zone_lookup")
    return named.load_zone_csv(zone_lines(spark, folder), name, fresh_dir(spark, "zones")).zones


def publish_named_tables(spark: SparkSession, folder: str) -> DataFrame:
    """From raw trips and the dictionary file to six named tables; what each
    holds when it is read by its name."""
    prefix = pipeline.unique_table_name("run") + "_"
    report = named.publish(spark, bronze(spark, folder), zone_lines(spark, folder), prefix, fresh_dir(spark, "published"))
    return named.describe_tables(spark, report.names)


def build_gold_tables(spark: SparkSession, folder: str) -> DataFrame:
    root = fresh_dir(spark, "tables")
    pipeline.build_gold_tables(spark, bronze(spark, folder), zones(spark, folder), root)
    return pipeline.stored_table_counts(spark, root)


def refresh_late_months(spark: SparkSession, folder: str) -> DataFrame:
    """Land trips, build every table, merge the late delivery and refresh
    the months it touched; return the refreshed monthly summary."""
    path, landed = _landed(spark, folder)
    root = fresh_dir(spark, "tables")
    z = zones(spark, folder)
    pipeline.build_gold_tables(spark, read_trips(spark, path), z, root, by_month=True)
    pipeline.refresh_late_months(
        spark, path, late(spark, folder), z, root, fresh_dir(spark, "staging")
    )
    return pipeline.read_gold(spark, root, "gold_monthly_performance")


def _stored(rows: DataFrame, label: str) -> DataFrame:
    """``rows``, written and read again."""
    path = fresh_dir(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def zone_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """The last month's expected pickups.  Trips are read once, to store the
    counts that the forecast is fitted to; its error is logged beside that of
    expecting the previous month again."""
    cells = _stored(forecast.monthly_cells(silver(spark, folder)), "demand-cells")
    expected = forecast.zone_demand_forecast(cells)
    log.info("mean squared errors: %s", forecast.forecast_errors(expected).first().asDict())
    return expected


def zone_period_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Any period's figures from stored monthly summaries.  A later month is
    added by storing its own summaries beside the others."""
    sketches = zone_periods.zone_month_sketches(silver(spark, folder))
    path = fresh_dir(spark, "zone-months")
    pipeline.write_months(sketches, path, "dynamic")
    return zone_periods.zone_period_profile(spark.read.schema(sketches.schema).parquet(path))


def zone_onward_earnings(spark: SparkSession, folder: str) -> DataFrame:
    """Trips are read once, to store a row per zone pair."""
    return earnings.zone_onward_earnings(_stored(earnings.route_earnings(silver(spark, folder)), "route-earnings"))


def overpriced_trips(spark: SparkSession, folder: str) -> DataFrame:
    trips = silver(spark, folder)
    return earnings.overpriced_trips(trips, _stored(earnings.usual_fares(trips), "usual-fares"))


def zone_vehicle_waits(spark: SparkSession, folder: str) -> DataFrame:
    return waits.zone_vehicle_waits(_stored(waits.zone_periods(silver(spark, folder)), "zone-periods"))
