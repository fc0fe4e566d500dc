-- Zones ranked for slot 10 on Friday: the top three and every zone tied for best.
WITH @USABLE(trip_records, trips)@,
@ZONES(trips, zoned)@,
cube AS (SELECT zone, slot, weekday, count(*) AS n FROM zoned GROUP BY ALL),
s AS (SELECT zone, score FROM @SCORES(cube; [5.0])@ WHERE slot = 10 AND weekday = 'Friday'),
r AS (SELECT CAST(row_number() OVER (ORDER BY score DESC, zone) AS INTEGER) AS rank, zone, score,
             score = max(score) OVER () AS best FROM s)
SELECT r.rank, r.zone, r.score, coalesce(n.n, 0) AS n_trips, r.best
FROM r LEFT JOIN (SELECT zone, count(*) AS n FROM zoned GROUP BY zone) n USING (zone)
WHERE r.rank <= 3 OR r.best
