-- dry_run_gap: reference SQL (DuckDB) over the tables trips, late_trips, zone_lookup.
SELECT valid_rows AS dry_run_valid, silver_rows, valid_rows - silver_rows AS gap_rows,
    total_rows - valid_rows - rejected_rows AS undetermined_rows
FROM (SELECT count(*) AS total_rows,
        count(*) FILTER (WHERE trip_distance > 0 AND trip_distance <= 100 AND fare_amount >= 0 AND NOT isnan(fare_amount)
      AND total_amount > 0 AND total_amount <= 500 AND tpep_dropoff_datetime > tpep_pickup_datetime
      AND date_sub('minute', tpep_pickup_datetime, tpep_dropoff_datetime) <= 180) AS valid_rows,
        count(*) FILTER (WHERE NOT (trip_distance > 0 AND trip_distance <= 100 AND fare_amount >= 0 AND NOT isnan(fare_amount)
      AND total_amount > 0 AND total_amount <= 500 AND tpep_dropoff_datetime > tpep_pickup_datetime
      AND date_sub('minute', tpep_pickup_datetime, tpep_dropoff_datetime) <= 180)) AS rejected_rows,
        count(*) FILTER (WHERE trip_distance > 0 AND trip_distance <= 100 AND fare_amount >= 0 AND NOT isnan(fare_amount)
          AND total_amount > 0 AND total_amount <= 500 AND tpep_dropoff_datetime > tpep_pickup_datetime
          AND date_sub('minute', tpep_pickup_datetime, tpep_dropoff_datetime) > 0 AND date_sub('minute', tpep_pickup_datetime, tpep_dropoff_datetime) <= 180) AS silver_rows
      FROM trips)
