-- Usable trips per (slot, weekday) and their share of all usable trips.
WITH @USABLE(trip_records, trips)@
SELECT slot, weekday, count(*) AS n_trips, count(*) / sum(count(*)) OVER () AS share
FROM trips GROUP BY slot, weekday
