-- Points of the 80 trips with the smallest trip_id, numbered as zones.
WITH @USABLE(trip_records, trips)@
SELECT CAST(row_number() OVER (ORDER BY trip_id) AS BIGINT) AS zone, trip_id, lat, lon
FROM (SELECT trip_id, lat, lon FROM trips ORDER BY trip_id LIMIT 80)
