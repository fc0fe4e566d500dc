-- One row per trip_id of the feed with the columns the dedup stream passes on.
SELECT DISTINCT ON (trip_id) trip_id, lpep_pickup_datetime, pickup_longitude, pickup_latitude,
       improvement_surcharge, received_at
FROM trip_records ORDER BY trip_id
