-- Usable trips with the zone of their nearest final centroid.
WITH @USABLE(trip_records, trips)@,
@ZONES(trips, zoned)@
SELECT trip_id, lon, lat, hours, weekday, slot, zone FROM zoned
