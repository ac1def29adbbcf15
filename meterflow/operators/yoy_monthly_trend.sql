-- yoy_monthly_trend: reference SQL (DuckDB) over the tables trips, late_trips, zone_lookup.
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
),
monthly AS (
    SELECT year, month,
        count(*) AS total_trips,
        sum(total_amount) AS total_revenue,
        avg(fare_amount) AS average_fare,
        avg(tip_amount) AS average_tip,
        avg(trip_distance) AS average_trip_distance,
        avg(trip_duration_minutes) AS average_trip_duration,
        sum(total_amount) / nullif(sum(trip_distance), 0) AS revenue_per_mile,
        sum(total_amount) / nullif(sum(trip_duration_minutes), 0) AS revenue_per_minute
    FROM silver
    GROUP BY year, month
)
SELECT a.year, a.month, a.total_trips, a.total_revenue, b.total_trips AS prior_trips, b.total_revenue AS prior_revenue,
    100.0 * (a.total_trips - b.total_trips) / nullif(b.total_trips, 0) AS trips_change_pct,
    100.0 * (a.total_revenue - b.total_revenue) / nullif(b.total_revenue, 0) AS revenue_change_pct
FROM monthly a LEFT JOIN monthly b ON CAST(a.year AS INTEGER) = CAST(b.year AS INTEGER) + 1 AND a.month = b.month
