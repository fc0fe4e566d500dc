-- Mean sigmoid against observed rate per class and probability bin, no_intercept_v1 on complete test rows.
WITH feats AS (
  SELECT DISTINCT ON (trip_id) trip_id, improvement_surcharge AS label, pickup_longitude AS lon, pickup_latitude AS lat,
         hour(ts) + minute(ts) / 60.0 AS hours
  FROM (SELECT *, @PARSE(lpep_pickup_datetime)@ AS ts FROM surcharge_test_trips) WHERE ts IS NOT NULL ORDER BY trip_id
),
p AS (
  SELECT w.class_index,
         1 / (1 + exp(-(w.intercept + w.weights[1] * f.lon + w.weights[2] * f.lat + w.weights[3] * f.hours))) AS p,
         CASE WHEN f.label = w.surcharge_class THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END AS y
  FROM feats f CROSS JOIN (SELECT * FROM surcharge_weights WHERE model_name = 'no_intercept_v1') w
  WHERE f.label IS NOT NULL AND f.lon IS NOT NULL AND f.lat IS NOT NULL
)
SELECT class_index, CAST(least(floor(p * 10), 9) AS INTEGER) AS bin, count(*) AS n_rows,
       avg(p) AS mean_predicted, avg(y) AS observed_rate
FROM p GROUP BY ALL
