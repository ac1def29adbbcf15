-- zone_lookup_unquoted: reference SQL (DuckDB) over the tables trips, late_trips, zone_lookup.
SELECT locationid,
    CASE WHEN length(trim(borough)) >= 2 AND starts_with(trim(borough), '"') AND ends_with(trim(borough), '"')
        THEN trim(substring(trim(borough), 2, length(trim(borough)) - 2)) ELSE trim(borough) END AS borough,
    CASE WHEN length(trim(zone)) >= 2 AND starts_with(trim(zone), '"') AND ends_with(trim(zone), '"')
        THEN trim(substring(trim(zone), 2, length(trim(zone)) - 2)) ELSE trim(zone) END AS zone,
    CASE WHEN length(trim(service_zone)) >= 2 AND starts_with(trim(service_zone), '"') AND ends_with(trim(service_zone), '"')
        THEN trim(substring(trim(service_zone), 2, length(trim(service_zone)) - 2)) ELSE trim(service_zone) END AS service_zone
FROM zone_lookup
