-- One-vs-rest target for class 0.3 on complete training rows.
WITH feats AS (
  SELECT DISTINCT ON (trip_id) trip_id, improvement_surcharge AS label, pickup_longitude AS lon, pickup_latitude AS lat,
         hour(ts) + minute(ts) / 60.0 AS hours
  FROM (SELECT *, @PARSE(lpep_pickup_datetime)@ AS ts FROM surcharge_train_trips) WHERE ts IS NOT NULL ORDER BY trip_id
)
SELECT trip_id, CASE WHEN label = 0.3::DOUBLE THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END AS target, lon, lat, hours
FROM feats WHERE label IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL
