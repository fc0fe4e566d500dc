-- Pickups of a zone and hour against the mean of the same hour on the seven days before.
WITH @USABLE(trip_records, trips)@,
@ZONES(trips, zoned)@,
n AS (SELECT z.zone, date_trunc('hour', p.ts) AS hour_start, count(*) AS n_trips
      FROM zoned z JOIN (SELECT DISTINCT trip_id, ts FROM trips_parsed) p USING (trip_id) GROUP BY ALL),
days AS (SELECT DISTINCT CAST(hour_start AS DATE) AS day FROM n),
compared AS (
  SELECT a.zone, a.hour_start, a.n_trips,
         (SELECT coalesce(sum(b.n_trips), 0) / 7.0 FROM n b, range(1, 8) r(d)
          WHERE b.zone = a.zone AND b.hour_start = a.hour_start - d * INTERVAL 1 DAY) AS usual,
         (SELECT count(*) FROM days
          WHERE day BETWEEN CAST(a.hour_start AS DATE) - 7 AND CAST(a.hour_start AS DATE) - 1) AS known
  FROM n a)
SELECT zone, hour_start, n_trips, CAST(usual AS DOUBLE) AS usual FROM compared
WHERE known = 7 AND n_trips > usual + 3 * sqrt(usual + 1)
