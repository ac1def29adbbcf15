"""Readers and writers of the trip tables."""

from meterflow.sources.files import (
    read_trips,
    read_zones,
    read_zone_csv,
    land_trips,
    write_table,
    compact,
    checkpoint_dir,
)
from meterflow.sources.conform import conform, conform_late_delivery
from meterflow.sources.catalog import register_table, repair_partitions, partition_counts

__all__ = [
    "read_trips",
    "read_zones",
    "read_zone_csv",
    "land_trips",
    "write_table",
    "compact",
    "checkpoint_dir",
    "conform",
    "conform_late_delivery",
    "register_table",
    "repair_partitions",
    "partition_counts",
]
