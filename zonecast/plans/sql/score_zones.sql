-- Naive Bayes score of every zone for all 84 (slot, weekday) cells, alpha 5.
WITH @USABLE(trip_records, trips)@,
@ZONES(trips, zoned)@,
cube AS (SELECT zone, slot, weekday, count(*) AS n FROM zoned GROUP BY ALL)
SELECT slot, weekday, zone, score FROM @SCORES(cube; [5.0])@
