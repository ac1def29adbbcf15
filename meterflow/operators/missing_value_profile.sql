-- missing_value_profile: reference SQL (DuckDB) over the tables trips, late_trips, zone_lookup.
SELECT count(*) AS total_rows,
    sum(CASE WHEN tpep_pickup_datetime IS NULL THEN 1 ELSE 0 END) AS missing_pickup_datetime,
    sum(CASE WHEN tpep_dropoff_datetime IS NULL THEN 1 ELSE 0 END) AS missing_dropoff_datetime,
    sum(CASE WHEN pulocationid IS NULL THEN 1 ELSE 0 END) AS missing_pickup_location,
    sum(CASE WHEN dolocationid IS NULL THEN 1 ELSE 0 END) AS missing_dropoff_location,
    sum(CASE WHEN trip_distance IS NULL THEN 1 ELSE 0 END) AS missing_trip_distance,
    sum(CASE WHEN fare_amount IS NULL THEN 1 ELSE 0 END) AS missing_fare,
    sum(CASE WHEN tip_amount IS NULL THEN 1 ELSE 0 END) AS missing_tip,
    sum(CASE WHEN total_amount IS NULL THEN 1 ELSE 0 END) AS missing_total_amount
FROM trips
