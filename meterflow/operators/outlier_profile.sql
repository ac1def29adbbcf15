-- outlier_profile: reference SQL (DuckDB) over the tables trips, late_trips, zone_lookup.
WITH distance_hist AS (
    SELECT v, count(*) AS c FROM (SELECT trip_distance AS v FROM trips) WHERE v IS NOT NULL GROUP BY v
),
distance_run AS (
    SELECT v, sum(c) OVER (ORDER BY v) AS at_or_below, sum(c) OVER () AS n FROM distance_hist
),
total_hist AS (
    SELECT v, count(*) AS c FROM (SELECT total_amount AS v FROM trips) WHERE v IS NOT NULL GROUP BY v
),
total_run AS (
    SELECT v, sum(c) OVER (ORDER BY v) AS at_or_below, sum(c) OVER () AS n FROM total_hist
),
duration_hist AS (
    SELECT v, count(*) AS c FROM (SELECT date_sub('minute', tpep_pickup_datetime, tpep_dropoff_datetime) AS v FROM trips) WHERE v IS NOT NULL GROUP BY v
),
duration_run AS (
    SELECT v, sum(c) OVER (ORDER BY v) AS at_or_below, sum(c) OVER () AS n FROM duration_hist
)
SELECT
    (SELECT min(v) FROM distance_run) AS min_distance,
    (SELECT min(v) FROM distance_run WHERE at_or_below * 100 >= n * 50) AS median_distance,
    (SELECT min(v) FROM distance_run WHERE at_or_below * 100 >= n * 95) AS p95_distance,
    (SELECT min(v) FROM distance_run WHERE at_or_below * 100 >= n * 99) AS p99_distance,
    (SELECT max(v) FROM distance_run) AS max_distance,
    (SELECT min(v) FROM total_run) AS min_total,
    (SELECT min(v) FROM total_run WHERE at_or_below * 100 >= n * 50) AS median_total,
    (SELECT min(v) FROM total_run WHERE at_or_below * 100 >= n * 95) AS p95_total,
    (SELECT min(v) FROM total_run WHERE at_or_below * 100 >= n * 99) AS p99_total,
    (SELECT max(v) FROM total_run) AS max_total,
    (SELECT min(v) FROM duration_run) AS min_duration,
    (SELECT min(v) FROM duration_run WHERE at_or_below * 100 >= n * 99) AS p99_duration,
    (SELECT max(v) FROM duration_run) AS max_duration
