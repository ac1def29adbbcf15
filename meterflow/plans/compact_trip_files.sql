-- compact_trip_files: reference SQL (DuckDB) over the tables trips, late_trips, zone_lookup.
SELECT * FROM trips
