-- Nearest seed centroid of every usable trip, lowest zone on ties.
WITH @USABLE(trip_records, trips)@,
@ZONES(trips, zoned)@
SELECT trip_id, zone FROM zoned_a1
