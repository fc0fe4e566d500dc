-- Per-class one-vs-rest accuracy of no_intercept_v1 on complete training rows.
WITH feats AS (
  SELECT DISTINCT ON (trip_id) trip_id, improvement_surcharge AS label, pickup_longitude AS lon, pickup_latitude AS lat,
         hour(ts) + minute(ts) / 60.0 AS hours
  FROM (SELECT *, @PARSE(lpep_pickup_datetime)@ AS ts FROM surcharge_train_trips) WHERE ts IS NOT NULL ORDER BY trip_id
)
SELECT w.class_index, w.surcharge_class,
       count(*) FILTER (WHERE (w.intercept + w.weights[1] * f.lon + w.weights[2] * f.lat + w.weights[3] * f.hours >= 0) = (f.label = w.surcharge_class)) AS n_right,
       100.0 * count(*) FILTER (WHERE (w.intercept + w.weights[1] * f.lon + w.weights[2] * f.lat + w.weights[3] * f.hours >= 0) = (f.label = w.surcharge_class)) / count(*) AS accuracy_pct
FROM feats f CROSS JOIN (SELECT * FROM surcharge_weights WHERE model_name = 'no_intercept_v1') w
WHERE f.label IS NOT NULL AND f.lon IS NOT NULL AND f.lat IS NOT NULL
GROUP BY w.class_index, w.surcharge_class
