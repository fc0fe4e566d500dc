-- Top three zones for every usable request.
WITH @USABLE(trip_records, trips)@,
@ZONES(trips, zoned)@,
cube AS (SELECT zone, slot, weekday, count(*) AS n FROM zoned GROUP BY ALL),
s AS (SELECT * FROM @SCORES(cube; [5.0])@),
top AS (SELECT slot, weekday, CAST(row_number() OVER (PARTITION BY slot, weekday ORDER BY score DESC, zone) AS INTEGER) AS rank,
               zone, score, score = max(score) OVER (PARTITION BY slot, weekday) AS best FROM s),
req AS (SELECT request_id, slot,
               CASE lower(trim(weekday, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)))
                 WHEN 'monday' THEN 'Monday' WHEN 'tuesday' THEN 'Tuesday' WHEN 'wednesday' THEN 'Wednesday'
                 WHEN 'thursday' THEN 'Thursday' WHEN 'friday' THEN 'Friday' WHEN 'saturday' THEN 'Saturday'
                 WHEN 'sunday' THEN 'Sunday' END AS wd
        FROM demand_requests)
SELECT req.request_id, top.rank, top.zone, top.score, top.best
FROM req JOIN top ON top.slot = req.slot AND top.weekday = req.wd
WHERE req.slot BETWEEN 1 AND 12 AND top.rank <= 3
