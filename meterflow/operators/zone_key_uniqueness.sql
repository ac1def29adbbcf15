-- zone_key_uniqueness: reference SQL (DuckDB) over the tables trips, late_trips, zone_lookup.
SELECT count(*) AS total_zone_rows, count(DISTINCT locationid) AS unique_location_ids FROM zone_lookup
