-- duplicate_trip_groups: reference SQL (DuckDB) over the tables trips, late_trips, zone_lookup.
SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, ratecodeid, store_and_fwd_flag, pulocationid, dolocationid, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, year, month, count(*) AS copies FROM trips GROUP BY ALL HAVING count(*) >= 2
