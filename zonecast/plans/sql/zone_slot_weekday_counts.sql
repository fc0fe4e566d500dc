-- Trips per (zone, slot, weekday) and their share of the zone.
WITH @USABLE(trip_records, trips)@,
@ZONES(trips, zoned)@
SELECT zone, slot, weekday, count(*) AS n_trips, count(*) / sum(count(*)) OVER (PARTITION BY zone) AS share_of_zone
FROM zoned GROUP BY zone, slot, weekday
