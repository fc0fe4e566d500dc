-- Surcharge labels per zone with their share of the zone's trips.
WITH @USABLE(trip_records, trips)@,
@ZONES(trips, zoned)@,
lab AS (SELECT DISTINCT ON (trip_id) trip_id, improvement_surcharge AS surcharge FROM trip_records ORDER BY trip_id)
SELECT zone, surcharge, count(*) AS n_trips, count(*) / sum(count(*)) OVER (PARTITION BY zone) AS share_of_zone
FROM zoned JOIN lab USING (trip_id) GROUP BY zone, surcharge
