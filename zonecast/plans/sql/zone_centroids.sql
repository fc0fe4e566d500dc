-- Mean coordinates of each zone's trips.
WITH @USABLE(trip_records, trips)@,
@ZONES(trips, zoned)@
SELECT zone, count(*) AS n_trips, avg(lat) AS mean_lat, avg(lon) AS mean_lon FROM zoned GROUP BY zone
