-- Centroids after 30 rounds (a fixed point repeats) and the first round that changed nothing.
WITH @USABLE(trip_records, trips)@,
@ZONES(trips, zoned)@
SELECT zone, lat, lon, CAST(@FIXEDPOINT(zoned)@ AS INTEGER) AS rounds_run FROM zoned_c30
