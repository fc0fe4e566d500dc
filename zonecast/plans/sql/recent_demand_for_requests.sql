-- Trips of each recommended zone in the hour before a request.
WITH @USABLE(trip_records, trips)@,
@ZONES(trips, zoned)@,
cube AS (SELECT zone, slot, weekday, count(*) AS n FROM zoned GROUP BY ALL),
s AS (SELECT * FROM @SCORES(cube; [5.0])@),
top AS (SELECT slot, weekday, CAST(row_number() OVER (PARTITION BY slot, weekday ORDER BY score DESC, zone) AS INTEGER) AS rank, zone
        FROM s),
req AS (SELECT request_id, slot, requested_at,
               lower(trim(weekday, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS wd
        FROM demand_requests),
asked AS (SELECT req.request_id, top.rank, top.zone, req.requested_at
          FROM req JOIN top ON top.slot = req.slot AND lower(top.weekday) = req.wd WHERE req.slot BETWEEN 1 AND 12 AND top.rank <= 3),
pickups AS (SELECT z.zone, p.ts FROM zoned z JOIN (SELECT DISTINCT trip_id, ts FROM trips_parsed) p USING (trip_id))
SELECT a.request_id, a.rank, a.zone, count(p.ts) AS n_recent
FROM asked a LEFT JOIN pickups p
  ON p.zone = a.zone AND p.ts >= a.requested_at - INTERVAL 1 HOUR AND p.ts < a.requested_at
GROUP BY ALL
