-- Trips under way at every pickup and at the start of every hour; the most of each hour, and when first.
WITH t AS (
  SELECT * FROM (
    SELECT DISTINCT ON (trip_id) trip_id, @PARSE(lpep_pickup_datetime)@ AS p, @PARSE(lpep_dropoff_datetime)@ AS d
    FROM trip_records ORDER BY trip_id)
  WHERE d > p AND d <= p + INTERVAL 24 HOUR),
moments AS (
  SELECT p AS m FROM t
  UNION SELECT h FROM (SELECT p, unnest(generate_series(date_trunc('hour', p), d, INTERVAL 1 HOUR)) AS h FROM t) WHERE h >= p),
busy AS (SELECT m, count(*) AS n FROM moments JOIN t ON t.p <= m AND m < t.d GROUP BY m)
SELECT date_trunc('hour', m) AS hour_start, max(n) AS peak_trips, arg_max(m, (n, -epoch(m))) AS peak_at
FROM busy GROUP BY 1
