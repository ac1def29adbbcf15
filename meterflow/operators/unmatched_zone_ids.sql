-- unmatched_zone_ids: reference SQL (DuckDB) over the tables trips, late_trips, zone_lookup.
SELECT role, location_id, count(*) AS trip_count FROM (
    SELECT 'pickup' AS role, pulocationid AS location_id FROM trips
    UNION ALL
    SELECT 'dropoff' AS role, dolocationid AS location_id FROM trips
) r
WHERE location_id IS NULL OR location_id NOT IN (SELECT locationid FROM zone_lookup WHERE locationid IS NOT NULL)
GROUP BY role, location_id
