-- The stored demand model: n per zone (all 80) and per (zone, slot) and (zone, weekday).
WITH @USABLE(trip_records, trips)@,
@ZONES(trips, zoned)@
SELECT CAST(z.range AS BIGINT) AS zone, 'zone' AS feature, '' AS value, coalesce(n.n, 0) AS n
FROM range(1, 81) z LEFT JOIN (SELECT zone, count(*) AS n FROM zoned GROUP BY zone) n ON n.zone = z.range
UNION ALL
SELECT zone, 'slot', CAST(slot AS VARCHAR), count(*) FROM zoned GROUP BY ALL
UNION ALL
SELECT zone, 'weekday', weekday, count(*) FROM zoned GROUP BY ALL
