-- One row per usable trip: parsed pickup, both coordinates.
WITH @USABLE(trip_records, trips)@
SELECT trip_id, lon, lat, hours, weekday, slot FROM trips
