-- Label and features of each training trip with a parsed pickup.
WITH feats AS (
  SELECT DISTINCT ON (trip_id) trip_id, improvement_surcharge AS label, pickup_longitude AS lon, pickup_latitude AS lat,
         hour(ts) + minute(ts) / 60.0 AS hours
  FROM (SELECT *, @PARSE(lpep_pickup_datetime)@ AS ts FROM surcharge_train_trips) WHERE ts IS NOT NULL ORDER BY trip_id
)
SELECT trip_id, label, lon, lat, hours FROM feats
