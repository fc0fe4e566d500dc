-- Trip count and distinct slots and weekdays among usable trips.
WITH @USABLE(trip_records, trips)@
SELECT count(*) AS n_trips, count(DISTINCT slot) AS n_slots, count(DISTINCT weekday) AS n_weekdays FROM trips
