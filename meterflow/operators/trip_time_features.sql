-- trip_time_features: reference SQL (DuckDB) over the tables trips, late_trips, zone_lookup.
SELECT tpep_pickup_datetime, tpep_dropoff_datetime, date_sub('minute', tpep_pickup_datetime, tpep_dropoff_datetime) AS trip_duration_minutes, hour(tpep_pickup_datetime) AS pickup_hour, isodow(tpep_pickup_datetime) AS pickup_day_of_week FROM trips
