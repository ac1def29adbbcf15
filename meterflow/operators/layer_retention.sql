-- layer_retention: reference SQL (DuckDB) over the tables trips, late_trips, zone_lookup.
SELECT bronze_rows, silver_rows, bronze_rows - silver_rows AS dropped_rows,
    CAST(silver_rows AS DOUBLE) / nullif(bronze_rows, 0) AS retention_rate
FROM (SELECT count(*) AS bronze_rows, count(*) FILTER (WHERE trip_distance > 0 AND trip_distance <= 100 AND fare_amount >= 0 AND NOT isnan(fare_amount)
          AND total_amount > 0 AND total_amount <= 500 AND tpep_dropoff_datetime > tpep_pickup_datetime
          AND date_sub('minute', tpep_pickup_datetime, tpep_dropoff_datetime) > 0 AND date_sub('minute', tpep_pickup_datetime, tpep_dropoff_datetime) <= 180) AS silver_rows FROM trips)
