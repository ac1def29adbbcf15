-- cleaning_rule_flags: reference SQL (DuckDB) over the tables trips, late_trips, zone_lookup.
SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, ratecodeid, store_and_fwd_flag, pulocationid, dolocationid, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, year, month, failed_rules,
    CASE WHEN (trip_distance > 0 AND trip_distance <= 100 AND fare_amount >= 0 AND NOT isnan(fare_amount)
          AND total_amount > 0 AND total_amount <= 500 AND tpep_dropoff_datetime > tpep_pickup_datetime
          AND date_sub('minute', tpep_pickup_datetime, tpep_dropoff_datetime) > 0 AND date_sub('minute', tpep_pickup_datetime, tpep_dropoff_datetime) <= 180) THEN 'valid' WHEN len(failed_rules) > 0 THEN 'rejected' ELSE 'undetermined' END AS verdict
FROM (SELECT *, list_filter([CASE WHEN NOT (trip_distance > 0) THEN 'distance_positive' END, CASE WHEN NOT (trip_distance <= 100) THEN 'distance_max' END, CASE WHEN NOT ((fare_amount >= 0 AND NOT isnan(fare_amount))) THEN 'fare_nonnegative' END, CASE WHEN NOT (total_amount > 0) THEN 'total_positive' END, CASE WHEN NOT (total_amount <= 500) THEN 'total_max' END, CASE WHEN NOT (tpep_dropoff_datetime > tpep_pickup_datetime) THEN 'dropoff_after_pickup' END, CASE WHEN NOT (date_sub('minute', tpep_pickup_datetime, tpep_dropoff_datetime) > 0) THEN 'duration_positive' END, CASE WHEN NOT (date_sub('minute', tpep_pickup_datetime, tpep_dropoff_datetime) <= 180) THEN 'duration_max' END], lambda x: x IS NOT NULL) AS failed_rules FROM trips)
