-- bronze_partition_counts: reference SQL (DuckDB) over the tables trips, late_trips, zone_lookup.
SELECT year, month, count(*) AS trip_count FROM trips GROUP BY year, month ORDER BY year, month
