-- airport_corridors: reference SQL (DuckDB) over the tables trips, late_trips, zone_lookup.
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
route_perf AS (
    SELECT s.year, s.month,
        s.pickup_location_id, pz.borough AS pickup_borough, pz.zone AS pickup_zone,
        s.dropoff_location_id, dz.borough AS dropoff_borough, dz.zone AS dropoff_zone,
        count(*) AS total_trips,
        sum(total_amount) AS total_revenue,
        avg(fare_amount) AS average_fare,
        avg(trip_distance) AS average_trip_distance,
        avg(trip_duration_minutes) AS average_trip_duration,
        sum(total_amount) / nullif(sum(trip_distance), 0) AS revenue_per_mile,
        sum(total_amount) / nullif(sum(trip_duration_minutes), 0) AS revenue_per_minute
    FROM silver s
    LEFT JOIN zone_lookup pz ON s.pickup_location_id = pz.locationid
    LEFT JOIN zone_lookup dz ON s.dropoff_location_id = dz.locationid
    GROUP BY ALL
),
airports AS (
    SELECT DISTINCT locationid FROM zone_lookup
    WHERE trim(replace(service_zone, '"', '')) = 'Airports'
)
SELECT pickup_location_id, pickup_zone, dropoff_location_id, dropoff_zone,
    CASE WHEN pa AND da THEN 'between_airports' WHEN pa THEN 'from_airport' ELSE 'to_airport' END AS direction,
    sum(total_trips) AS trips, sum(total_revenue) AS revenue
FROM (SELECT r.*, r.pickup_location_id IN (SELECT locationid FROM airports) AS pa,
             r.dropoff_location_id IN (SELECT locationid FROM airports) AS da
      FROM route_perf r)
WHERE coalesce(pa, false) OR coalesce(da, false)
GROUP BY pickup_location_id, pickup_zone, dropoff_location_id, dropoff_zone, pa, da
ORDER BY revenue DESC, pickup_location_id NULLS LAST, dropoff_location_id NULLS LAST, pickup_zone NULLS LAST, dropoff_zone NULLS LAST
LIMIT 10
