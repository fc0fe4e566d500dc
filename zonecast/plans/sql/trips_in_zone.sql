-- Zoned trips of zone 1 in slot 10.
WITH @USABLE(trip_records, trips)@,
@ZONES(trips, zoned)@
SELECT trip_id, lon, lat, hours, weekday, slot, zone FROM zoned WHERE zone = 1 AND slot = 10
