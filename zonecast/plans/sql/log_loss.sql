-- Mean cross-entropy per class of with_intercept_v1 on complete training rows.
WITH feats AS (
  SELECT DISTINCT ON (trip_id) trip_id, improvement_surcharge AS label, pickup_longitude AS lon, pickup_latitude AS lat,
         hour(ts) + minute(ts) / 60.0 AS hours
  FROM (SELECT *, @PARSE(lpep_pickup_datetime)@ AS ts FROM surcharge_train_trips) WHERE ts IS NOT NULL ORDER BY trip_id
),
m AS (
  SELECT w.class_index, w.surcharge_class, f.lon, f.lat, f.hours,
         CASE WHEN f.label = w.surcharge_class THEN 1.0 ELSE 0.0 END AS y,
         w.intercept + w.weights[1] * f.lon + w.weights[2] * f.lat + w.weights[3] * f.hours AS margin
  FROM feats f CROSS JOIN (SELECT * FROM surcharge_weights WHERE model_name = 'with_intercept_v1') w
  WHERE f.label IS NOT NULL AND f.lon IS NOT NULL AND f.lat IS NOT NULL
)
SELECT class_index, surcharge_class, count(*) AS n_rows,
       avg(greatest(margin, 0) + ln(1 + exp(-abs(margin))) - y * margin) AS log_loss
FROM m GROUP BY class_index, surcharge_class
