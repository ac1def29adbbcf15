-- trip_unit_revenue: reference SQL (DuckDB) over the tables trips, late_trips, zone_lookup.
SELECT total_amount, trip_distance, date_sub('minute', tpep_pickup_datetime, tpep_dropoff_datetime) AS trip_duration_minutes,
    total_amount / nullif(trip_distance, 0) AS revenue_per_mile,
    total_amount / nullif(date_sub('minute', tpep_pickup_datetime, tpep_dropoff_datetime), 0) AS revenue_per_minute
FROM trips
