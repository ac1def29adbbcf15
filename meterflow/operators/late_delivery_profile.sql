-- late_delivery_profile: reference SQL (DuckDB) over the tables trips, late_trips, zone_lookup.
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
),
flagged AS (
    SELECT c.year, c.month, EXISTS (
        SELECT 1 FROM trips t WHERE t.vendorid IS NOT DISTINCT FROM c.vendorid AND t.tpep_pickup_datetime IS NOT DISTINCT FROM c.tpep_pickup_datetime AND t.tpep_dropoff_datetime IS NOT DISTINCT FROM c.tpep_dropoff_datetime AND t.passenger_count IS NOT DISTINCT FROM c.passenger_count AND t.trip_distance IS NOT DISTINCT FROM c.trip_distance AND t.ratecodeid IS NOT DISTINCT FROM c.ratecodeid AND t.store_and_fwd_flag IS NOT DISTINCT FROM c.store_and_fwd_flag AND t.pulocationid IS NOT DISTINCT FROM c.pulocationid AND t.dolocationid IS NOT DISTINCT FROM c.dolocationid AND t.payment_type IS NOT DISTINCT FROM c.payment_type AND t.fare_amount IS NOT DISTINCT FROM c.fare_amount AND t.extra IS NOT DISTINCT FROM c.extra AND t.mta_tax IS NOT DISTINCT FROM c.mta_tax AND t.tip_amount IS NOT DISTINCT FROM c.tip_amount AND t.tolls_amount IS NOT DISTINCT FROM c.tolls_amount AND t.improvement_surcharge IS NOT DISTINCT FROM c.improvement_surcharge AND t.total_amount IS NOT DISTINCT FROM c.total_amount AND t.year IS NOT DISTINCT FROM c.year AND t.month IS NOT DISTINCT FROM c.month
    ) AS resent FROM conformed c
)
SELECT year, month, count(*) AS total_rows, count(*) FILTER (WHERE resent) AS resent_rows, count(*) FILTER (WHERE NOT resent) AS new_rows
FROM flagged GROUP BY year, month
