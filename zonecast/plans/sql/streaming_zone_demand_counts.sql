-- Trips per (zone, slot, weekday) under the fitted zones.
WITH @USABLE(trip_records, trips)@,
@ZONES(trips, zoned)@
SELECT zone, slot, weekday, count(*) AS n_trips FROM zoned GROUP BY zone, slot, weekday
