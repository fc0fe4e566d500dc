-- The 1000 rows with the smallest trip_id.
SELECT trip_id, lpep_pickup_datetime, pickup_longitude, pickup_latitude, improvement_surcharge
FROM trip_records ORDER BY trip_id LIMIT 1000
