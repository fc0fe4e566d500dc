-- Zones that label at least one trip.
WITH @USABLE(trip_records, trips)@,
@ZONES(trips, zoned)@
SELECT DISTINCT zone FROM zoned
