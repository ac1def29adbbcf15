-- vendor_quality_profile: reference SQL (DuckDB) over the tables trips, late_trips, zone_lookup.
WITH raw AS (
    SELECT *, date_sub('minute', tpep_pickup_datetime, tpep_dropoff_datetime) AS m FROM trips
),
judged AS (
    SELECT vendorid,
        trip_distance > 0 AS distance_positive,
        trip_distance <= 100 AS distance_max,
        fare_amount >= 0 AND NOT isnan(fare_amount) AS fare_nonnegative,
        total_amount > 0 AS total_positive,
        total_amount <= 500 AS total_max,
        tpep_dropoff_datetime > tpep_pickup_datetime AS dropoff_after_pickup,
        m > 0 AS duration_positive,
        m <= 180 AS duration_max
    FROM raw
)
SELECT vendorid,
    count(*) AS raw_rows,
    count(*) FILTER (WHERE distance_positive AND distance_max AND fare_nonnegative AND total_positive
        AND total_max AND dropoff_after_pickup AND duration_positive AND duration_max) AS kept_rows,
    kept_rows::DOUBLE / raw_rows AS retention_rate,
    count(*) FILTER (WHERE NOT distance_positive) AS failed_distance_positive,
    count(*) FILTER (WHERE NOT distance_max) AS failed_distance_max,
    count(*) FILTER (WHERE NOT fare_nonnegative) AS failed_fare_nonnegative,
    count(*) FILTER (WHERE NOT total_positive) AS failed_total_positive,
    count(*) FILTER (WHERE NOT total_max) AS failed_total_max,
    count(*) FILTER (WHERE NOT dropoff_after_pickup) AS failed_dropoff_after_pickup,
    count(*) FILTER (WHERE NOT duration_positive) AS failed_duration_positive,
    count(*) FILTER (WHERE NOT duration_max) AS failed_duration_max
FROM judged GROUP BY vendorid
