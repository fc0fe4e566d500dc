-- Class 0.3 of no_intercept_v1 on the binarized training rows: margin >= 0 is positive.
WITH feats AS (
  SELECT DISTINCT ON (trip_id) trip_id, improvement_surcharge AS label, pickup_longitude AS lon, pickup_latitude AS lat,
         hour(ts) + minute(ts) / 60.0 AS hours
  FROM (SELECT *, @PARSE(lpep_pickup_datetime)@ AS ts FROM surcharge_train_trips) WHERE ts IS NOT NULL ORDER BY trip_id
)
SELECT f.trip_id, CASE WHEN f.label = 0.3::DOUBLE THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END AS target,
       CASE WHEN (w1.intercept + w1.weights[1] * f.lon + w1.weights[2] * f.lat + w1.weights[3] * f.hours) >= 0 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END AS predicted
FROM feats f CROSS JOIN (SELECT * FROM surcharge_weights WHERE model_name = 'no_intercept_v1' AND class_index = 1) w1
WHERE f.label IS NOT NULL AND f.lon IS NOT NULL AND f.lat IS NOT NULL
