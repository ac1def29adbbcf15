-- borough_demand_share: reference SQL (DuckDB) over the tables trips, late_trips, zone_lookup.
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
zone_perf AS (
    SELECT s.year, s.month, s.pickup_location_id,
        coalesce(z.borough, 'Unknown') AS pickup_borough,
        coalesce(z.zone, 'Unknown') AS pickup_zone,
        count(*) AS total_trips,
        sum(total_amount) AS total_revenue,
        avg(fare_amount) AS average_fare,
        avg(tip_amount) AS average_tip,
        avg(trip_distance) AS average_trip_distance,
        avg(trip_duration_minutes) AS average_trip_duration,
        sum(total_amount) / nullif(sum(trip_distance), 0) AS revenue_per_mile,
        sum(total_amount) / nullif(sum(trip_duration_minutes), 0) AS revenue_per_minute
    FROM silver s LEFT JOIN zone_lookup z ON s.pickup_location_id = z.locationid
    GROUP BY ALL
)
SELECT pickup_borough, trips, revenue,
    CAST(trips AS DOUBLE) / nullif(sum(trips) OVER (), 0) AS trip_share,
    revenue / nullif(sum(revenue) OVER (), 0) AS revenue_share
FROM (SELECT pickup_borough, sum(total_trips) AS trips, sum(total_revenue) AS revenue FROM zone_perf GROUP BY pickup_borough)
