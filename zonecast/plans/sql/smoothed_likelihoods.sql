-- Smoothed P(value | zone) for every zone 1..80 and every seen slot and weekday, alpha 5.
WITH @USABLE(trip_records, trips)@,
@ZONES(trips, zoned)@,
nz AS (SELECT CAST(z.range AS BIGINT) AS zone, coalesce(n.n, 0) AS n
       FROM range(1, 81) z LEFT JOIN (SELECT zone, count(*) AS n FROM zoned GROUP BY zone) n ON n.zone = z.range),
vals AS (SELECT DISTINCT 'slot' AS feature, CAST(slot AS VARCHAR) AS value FROM zoned
         UNION ALL SELECT DISTINCT 'weekday', weekday FROM zoned),
v AS (SELECT feature, count(*) AS v FROM vals GROUP BY feature),
fc AS (SELECT zone, 'slot' AS feature, CAST(slot AS VARCHAR) AS value, count(*) AS n FROM zoned GROUP BY ALL
       UNION ALL SELECT zone, 'weekday', weekday, count(*) FROM zoned GROUP BY ALL)
SELECT nz.zone, vals.feature, vals.value,
       (coalesce(fc.n, 0) + 5.0::DOUBLE) / (nz.n + 5.0::DOUBLE * v.v) AS likelihood
FROM nz CROSS JOIN vals JOIN v USING (feature)
LEFT JOIN fc ON fc.zone = nz.zone AND fc.feature = vals.feature AND fc.value = vals.value
