-- misfiled_trips: reference SQL (DuckDB) over the tables trips, late_trips, zone_lookup.
SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, ratecodeid, store_and_fwd_flag, pulocationid, dolocationid, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, year, month, CAST(year(tpep_pickup_datetime) AS VARCHAR) AS pickup_year, lpad(CAST(month(tpep_pickup_datetime) AS VARCHAR), 2, '0') AS pickup_month
FROM trips
WHERE tpep_pickup_datetime IS NOT NULL
  AND NOT coalesce(year(tpep_pickup_datetime) = TRY_CAST(year AS INTEGER) AND month(tpep_pickup_datetime) = TRY_CAST(month AS INTEGER), false)
