-- hourly_revenue_by_month: reference SQL (DuckDB) over the tables trips, late_trips, zone_lookup.
WITH silver AS (
    SELECT
        vendorid AS vendor_id,
        tpep_pickup_datetime AS pickup_datetime,
        tpep_dropoff_datetime AS dropoff_datetime,
        passenger_count,
        trip_distance,
        ratecodeid AS rate_code_id,
        store_and_fwd_flag,
        pulocationid AS pickup_location_id,
        dolocationid AS dropoff_location_id,
        payment_type,
        fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
        m AS trip_duration_minutes,
        total_amount / trip_distance AS revenue_per_mile,
        total_amount / m AS revenue_per_minute,
        hour(tpep_pickup_datetime) AS pickup_hour,
        isodow(tpep_pickup_datetime) AS pickup_day_of_week,
        year,
        month
    FROM (SELECT *, date_sub('minute', tpep_pickup_datetime, tpep_dropoff_datetime) AS m FROM trips)
    WHERE trip_distance > 0 AND trip_distance <= 100
      AND fare_amount >= 0 AND NOT isnan(fare_amount)
      AND total_amount > 0 AND total_amount <= 500
      AND tpep_dropoff_datetime > tpep_pickup_datetime
      AND m > 0 AND m <= 180
)
SELECT year, month, pickup_hour, count(*) AS total_trips, sum(total_amount) AS total_revenue,
    sum(total_amount) / nullif(sum(trip_duration_minutes), 0) AS revenue_per_minute
FROM silver GROUP BY year, month, pickup_hour
