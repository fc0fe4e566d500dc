-- Log-space busiest zone for Friday at exactly 18.5 hours, alpha 5.
WITH @USABLE(trip_records, trips)@,
@ZONES(trips, zoned)@,
sz AS (SELECT count(*) AS n_all, count(DISTINCT weekday) AS vw, count(DISTINCT hours) AS vh FROM zoned),
z AS (SELECT zone, count(*) AS n,
             count(*) FILTER (WHERE weekday = 'Friday') AS nw,
             count(*) FILTER (WHERE hours = 18.5) AS nh
      FROM zoned GROUP BY zone)
SELECT zone,
       ln(n / n_all) + ln((nw + 5.0::DOUBLE) / (n + 5.0::DOUBLE * vw)) + ln((nh + 5.0::DOUBLE) / (n + 5.0::DOUBLE * vh)) AS log_score
FROM z CROSS JOIN sz ORDER BY log_score DESC, zone LIMIT 1
