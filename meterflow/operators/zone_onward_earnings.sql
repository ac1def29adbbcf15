-- zone_onward_earnings: reference SQL (DuckDB) over the tables trips, late_trips, zone_lookup.
WITH RECURSIVE silver AS (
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
route AS (
    SELECT pickup_location_id AS p, dropoff_location_id AS d, count(*) AS n,
        sum(total_amount) AS r, sum(trip_duration_minutes) AS m
    FROM silver WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL GROUP BY ALL
),
zone AS (SELECT p, sum(n) AS n, sum(r) AS r, sum(m) AS m FROM route GROUP BY p),
-- Where a driver who set out from a zone may start the next trip, and how likely.
place AS (
    SELECT p AS origin, p AS at, 1.0::DOUBLE AS chance, 1 AS trip FROM zone
    UNION ALL
    SELECT DISTINCT origin, d, sum(chance * route.n / zone.n) OVER (PARTITION BY origin, d), trip + 1
    FROM place JOIN route ON route.p = place.at JOIN zone ON zone.p = place.at
    WHERE trip < 10
),
sums AS (
    SELECT origin, sum(chance * r / n) AS revenue, sum(chance * m / n) AS minutes
    FROM place JOIN zone ON zone.p = place.at GROUP BY origin
)
SELECT p AS pickup_location_id, n AS total_trips, revenue AS expected_revenue, minutes AS expected_minutes,
    revenue / minutes AS onward_revenue_per_minute, r / m AS first_revenue_per_minute
FROM zone JOIN sums ON origin = p
