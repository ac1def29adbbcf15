-- overpriced_trips: reference SQL (DuckDB) over the tables trips, late_trips, zone_lookup.
WITH silver AS (
    SELECT vendorid AS vendor_id, tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
        pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id, ratecodeid AS rate_code_id,
        trip_distance, fare_amount, total_amount, m AS trip_duration_minutes, year, month
    FROM (SELECT *, date_sub('minute', tpep_pickup_datetime, tpep_dropoff_datetime) AS m FROM trips)
    WHERE trip_distance > 0 AND trip_distance <= 100
      AND fare_amount >= 0 AND NOT isnan(fare_amount)
      AND total_amount > 0 AND total_amount <= 500
      AND tpep_dropoff_datetime > tpep_pickup_datetime
      AND m > 0 AND m <= 180
),
usual AS (
    SELECT pickup_location_id, dropoff_location_id, quantile_disc(fare_amount, 0.5) AS usual_fare, count(*) AS route_trips
    FROM silver WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL
    GROUP BY ALL HAVING count(*) >= 30
)
SELECT vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id, rate_code_id,
    trip_distance, fare_amount, total_amount, usual_fare, route_trips
FROM silver JOIN usual USING (pickup_location_id, dropoff_location_id)
WHERE fare_amount > 3 * usual_fare
