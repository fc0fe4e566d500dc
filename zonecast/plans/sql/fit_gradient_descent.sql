-- Ten rounds of full-batch gradient descent with intercept for class 0.3, loss after each.
WITH feats AS (
  SELECT DISTINCT ON (trip_id) trip_id, improvement_surcharge AS label, pickup_longitude AS lon, pickup_latitude AS lat,
         hour(ts) + minute(ts) / 60.0 AS hours
  FROM (SELECT *, @PARSE(lpep_pickup_datetime)@ AS ts FROM surcharge_train_trips) WHERE ts IS NOT NULL ORDER BY trip_id
),
rows AS (
  SELECT CASE WHEN label = 0.3::DOUBLE THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END AS y, lon, lat, hours
  FROM feats WHERE label IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL
),
@DESCENT(rows, gd)@
SELECT CAST(round AS INTEGER) AS round, intercept, w_lon, w_lat, w_hours, log_loss FROM gd
