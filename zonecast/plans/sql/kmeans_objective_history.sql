-- Objective, empty zones and moved points under the seeds and after each of 30 rounds.
WITH @USABLE(trip_records, trips)@,
@ZONES(trips, zoned)@,
@ROUNDSTATS(trips, zoned)@
SELECT CAST(round AS INTEGER) AS round, objective, CAST(empty_zones AS INTEGER) AS empty_zones, moved
FROM zoned_history
