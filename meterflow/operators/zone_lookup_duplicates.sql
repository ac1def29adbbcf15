-- zone_lookup_duplicates: reference SQL (DuckDB) over the tables trips, late_trips, zone_lookup.
SELECT locationid, count(*) AS row_count, count(DISTINCT zone) AS distinct_names
FROM zone_lookup WHERE locationid IS NOT NULL GROUP BY locationid HAVING count(*) >= 2
