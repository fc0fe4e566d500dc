-- Trips per (zone, slot) and per (zone, weekday).
WITH @USABLE(trip_records, trips)@,
@ZONES(trips, zoned)@
SELECT zone, 'slot' AS feature, CAST(slot AS VARCHAR) AS value, count(*) AS n FROM zoned GROUP BY zone, slot
UNION ALL
SELECT zone, 'weekday' AS feature, weekday AS value, count(*) AS n FROM zoned GROUP BY zone, weekday
