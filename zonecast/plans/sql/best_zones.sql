-- Zones tied for the best score of each cell, ascending, and that score.
WITH @USABLE(trip_records, trips)@,
@ZONES(trips, zoned)@,
cube AS (SELECT zone, slot, weekday, count(*) AS n FROM zoned GROUP BY ALL),
s AS (SELECT * FROM @SCORES(cube; [5.0])@)
SELECT slot, weekday, list(zone ORDER BY zone) AS best_zones, max(score) AS best_score
FROM (SELECT *, max(score) OVER (PARTITION BY slot, weekday) AS m FROM s) WHERE score = m
GROUP BY slot, weekday
