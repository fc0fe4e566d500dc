-- Distance between each zone's holdout mean and its training centroid.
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
cube AS (SELECT zone, slot, weekday, count(*) AS n FROM zoned GROUP BY ALL)
SELECT m.zone, m.n_points,
       sqrt((m.mean_lat - c.lat) * (m.mean_lat - c.lat) + (m.mean_lon - c.lon) * (m.mean_lon - c.lon)) AS drift
FROM (SELECT zone, count(*) AS n_points, avg(lat) AS mean_lat, avg(lon) AS mean_lon FROM hold_zoned GROUP BY zone) m
JOIN zoned_c30 c USING (zone)
