-- Centroids after 30 rounds and the points nearest to each.
WITH @USABLE(trip_records, trips)@,
@ZONES(trips, zoned)@
SELECT c.zone, c.lat, c.lon, coalesce(n.n, 0) AS n_points
FROM zoned_c30 c LEFT JOIN (SELECT zone, count(*) AS n FROM zoned GROUP BY zone) n USING (zone)
