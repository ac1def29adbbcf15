-- bronze_row_count: reference SQL (DuckDB) over the tables trips, late_trips, zone_lookup.
SELECT count(*) AS total_rows FROM trips
