-- Trips per zone 1..80, empty zones with 0.
WITH @USABLE(trip_records, trips)@,
@ZONES(trips, zoned)@
SELECT CAST(z.zone AS BIGINT) AS zone, coalesce(n.n, 0) AS n_trips
FROM (SELECT range AS zone FROM range(1, 81)) z
LEFT JOIN (SELECT zone, count(*) AS n FROM zoned GROUP BY zone) n USING (zone)
