-- passenger_count_profile: reference SQL (DuckDB) over the tables trips, late_trips, zone_lookup.
SELECT year, month, passenger_count,
    count(*) AS raw_rows,
    count(*) FILTER (WHERE trip_distance > 0 AND trip_distance <= 100
        AND fare_amount >= 0 AND NOT isnan(fare_amount)
        AND total_amount > 0 AND total_amount <= 500
        AND tpep_dropoff_datetime > tpep_pickup_datetime
        AND m > 0 AND m <= 180) AS kept_rows
FROM (SELECT *, date_sub('minute', tpep_pickup_datetime, tpep_dropoff_datetime) AS m FROM trips)
GROUP BY year, month, passenger_count
