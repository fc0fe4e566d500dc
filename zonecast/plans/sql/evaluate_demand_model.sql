-- Holdout accuracy for each of the eight smoothing values.
WITH r AS (
  SELECT *, row_number() OVER (ORDER BY trip_id) AS rn, count(*) OVER () AS n_all FROM trip_records
),
train_rows AS (SELECT * EXCLUDE (rn, n_all) FROM r WHERE rn <= floor(0.8 * n_all)),
rest AS (SELECT * FROM trip_records EXCEPT SELECT * FROM train_rows),
hold_rows AS (
  SELECT * EXCLUDE (hn) FROM (SELECT *, row_number() OVER (ORDER BY trip_id) AS hn FROM rest)
  WHERE hn <= (SELECT floor(0.02 * count(*)) FROM trip_records)
),
@USABLE(train_rows, train)@,
@USABLE(hold_rows, hold)@,
@ZONES(train, zoned)@,
hold_zoned AS MATERIALIZED (
  SELECT h.*, min_by(c.zone, (sqrt((h.lat - c.lat) * (h.lat - c.lat) + (h.lon - c.lon) * (h.lon - c.lon)), c.zone)) AS zone
  FROM hold h CROSS JOIN zoned_c30 c GROUP BY ALL
),
cube AS (SELECT zone, slot, weekday, count(*) AS n FROM zoned GROUP BY ALL),
s AS (SELECT * FROM @SCORES(cube; [0.001, 0.01, 0.2, 5.0, 10.0, 20.0, 30.0, 35.0])@),
pred AS (
  SELECT alpha, slot, weekday, list(zone ORDER BY zone) AS best_zones, min(zone) AS predicted FROM (
    SELECT *, max(score) OVER (PARTITION BY alpha, slot, weekday) AS m FROM s) WHERE score = m
  GROUP BY alpha, slot, weekday
)
SELECT p.alpha, 100.0 * count(*) FILTER (WHERE h.zone = p.predicted) / count(*) AS accuracy_pct, count(*) AS n_holdout
FROM hold_zoned h JOIN pred p ON p.slot = h.slot AND p.weekday = h.weekday
GROUP BY p.alpha
