-- Distinct trips with a parsed pickup and both coordinates.
WITH p AS (
  SELECT DISTINCT ON (trip_id) trip_id,
         CAST(@PARSE(lpep_pickup_datetime)@ AS TIMESTAMP) AS pickup_ts,
         pickup_longitude AS lon, pickup_latitude AS lat, improvement_surcharge AS surcharge
  FROM trip_records ORDER BY trip_id
)
SELECT * FROM p WHERE pickup_ts IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL
