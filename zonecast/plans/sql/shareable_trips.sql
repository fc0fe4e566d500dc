-- Every trip compared with every other.
WITH t AS (
  SELECT * FROM (
    SELECT DISTINCT ON (trip_id) trip_id, @PARSE(lpep_pickup_datetime)@ AS p, pickup_latitude AS a, pickup_longitude AS o,
           dropoff_latitude AS ta, dropoff_longitude AS tl
    FROM trip_records ORDER BY trip_id)
  WHERE p IS NOT NULL AND a + o + ta + tl IS NOT NULL AND NOT (a = 0 AND o = 0) AND NOT (ta = 0 AND tl = 0))
SELECT x.trip_id, count(y.trip_id) AS n_partners
FROM t x LEFT JOIN t y
  ON x.trip_id <> y.trip_id AND abs(epoch(x.p) - epoch(y.p)) <= 600
  AND sqrt((x.a - y.a) * (x.a - y.a) + (x.o - y.o) * (x.o - y.o)) <= 0.005
  AND sqrt((x.ta - y.ta) * (x.ta - y.ta) + (x.tl - y.tl) * (x.tl - y.tl)) <= 0.01
GROUP BY x.trip_id
