-- Centroids after one round from the seeds, with the points each zone got.
WITH @USABLE(trip_records, trips)@,
@ZONES(trips, zoned)@
SELECT c.zone, c.lat, c.lon, coalesce(n.n, 0) AS n_points
FROM zoned_c1 c LEFT JOIN (SELECT zone, count(*) AS n FROM zoned_a1 GROUP BY zone) n USING (zone)
