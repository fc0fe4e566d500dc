-- Overall accuracy of no_intercept_v1 on the test trips.
WITH feats AS (
  SELECT DISTINCT ON (trip_id) trip_id, improvement_surcharge AS label, pickup_longitude AS lon, pickup_latitude AS lat,
         hour(ts) + minute(ts) / 60.0 AS hours
  FROM (SELECT *, @PARSE(lpep_pickup_datetime)@ AS ts FROM surcharge_test_trips) WHERE ts IS NOT NULL ORDER BY trip_id
),
m AS (
  SELECT f.trip_id, f.label, (w1.intercept + w1.weights[1] * f.lon + w1.weights[2] * f.lat + w1.weights[3] * f.hours) AS margin_1, (w2.intercept + w2.weights[1] * f.lon + w2.weights[2] * f.lat + w2.weights[3] * f.hours) AS margin_2, (w3.intercept + w3.weights[1] * f.lon + w3.weights[2] * f.lat + w3.weights[3] * f.hours) AS margin_3,
         w1.surcharge_class AS c1, w2.surcharge_class AS c2, w3.surcharge_class AS c3
  FROM feats f CROSS JOIN (SELECT * FROM surcharge_weights WHERE model_name = 'no_intercept_v1' AND class_index = 1) w1 CROSS JOIN (SELECT * FROM surcharge_weights WHERE model_name = 'no_intercept_v1' AND class_index = 2) w2 CROSS JOIN (SELECT * FROM surcharge_weights WHERE model_name = 'no_intercept_v1' AND class_index = 3) w3
),
p AS (
  SELECT *, CASE WHEN margin_1 IS NULL OR margin_2 IS NULL OR margin_3 IS NULL THEN NULL
                 WHEN margin_1 >= margin_2 AND margin_1 >= margin_3 THEN c1
                 WHEN margin_2 >= margin_3 THEN c2 ELSE c3 END AS predicted
  FROM m
),
scored AS (
  SELECT trip_id, label AS actual, predicted, coalesce(label = predicted, false) AS correct FROM p
)
SELECT count(*) AS n_rows, count(*) FILTER (WHERE correct) AS n_correct, 100.0 * count(*) FILTER (WHERE correct) / count(*) AS accuracy_pct FROM scored
