-- conform_late_delivery: reference SQL (DuckDB) over the tables trips, late_trips, zone_lookup.
WITH conformed AS (
    SELECT
        CAST(vendorid AS BIGINT) AS vendorid,
        tpep_pickup_datetime, tpep_dropoff_datetime,
        CASE WHEN passenger_count = floor(passenger_count) AND passenger_count >= -9.223372036854775808e18 AND passenger_count < 9.223372036854775808e18 THEN CAST(passenger_count AS BIGINT) END AS passenger_count,
        trip_distance,
        CASE WHEN ratecodeid = floor(ratecodeid) AND ratecodeid >= -9.223372036854775808e18 AND ratecodeid < 9.223372036854775808e18 THEN CAST(ratecodeid AS BIGINT) END AS ratecodeid,
        store_and_fwd_flag,
        CAST(pulocationid AS BIGINT) AS pulocationid,
        CAST(dolocationid AS BIGINT) AS dolocationid,
        CASE WHEN payment_type = floor(payment_type) AND payment_type >= -9.223372036854775808e18 AND payment_type < 9.223372036854775808e18 THEN CAST(payment_type AS BIGINT) END AS payment_type,
        fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
        year,
        lpad(month, 2, '0') AS month
    FROM late_trips
)
SELECT * FROM conformed
