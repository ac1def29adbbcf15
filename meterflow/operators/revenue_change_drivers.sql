-- revenue_change_drivers: reference SQL (DuckDB) over the tables trips, late_trips, zone_lookup.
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
route AS (
    SELECT CAST(year AS INTEGER) AS y, year, month, pickup_location_id AS p, dropoff_location_id AS d,
        count(*) AS n, sum(total_amount) AS r
    FROM silver GROUP BY ALL
),
months AS (SELECT y, year, month, sum(n) AS n, sum(r) AS r FROM route GROUP BY ALL),
price AS (
    SELECT a.y, a.month, sum(a.r - a.n * b.r / b.n) AS effect
    FROM route a JOIN route b ON a.y = b.y + 1 AND a.month = b.month
     AND a.p IS NOT DISTINCT FROM b.p AND a.d IS NOT DISTINCT FROM b.d
    GROUP BY ALL
)
SELECT a.year, a.month, a.r AS total_revenue, b.r AS prior_revenue,
    (a.n - b.n) * b.r / b.n AS volume_effect,
    a.r - b.r - (a.n - b.n) * b.r / b.n - coalesce(price.effect, 0) AS mix_effect,
    coalesce(price.effect, 0) AS price_effect
FROM months a JOIN months b ON a.y = b.y + 1 AND a.month = b.month
LEFT JOIN price ON price.y = a.y AND price.month = a.month
