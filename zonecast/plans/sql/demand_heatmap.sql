-- Best zone of every cell with its centroid, score, the cell's trips and the zone's share of them.
WITH @USABLE(trip_records, trips)@,
@ZONES(trips, zoned)@,
cube AS (SELECT zone, slot, weekday, count(*) AS n FROM zoned GROUP BY ALL),
s AS (SELECT * FROM @SCORES(cube; [5.0])@),
b AS (SELECT slot, weekday, min(zone) AS zone FROM (
        SELECT *, max(score) OVER (PARTITION BY slot, weekday) AS m FROM s) WHERE score = m GROUP BY slot, weekday),
cells AS (SELECT slot, weekday, sum(n) AS cell_trips FROM cube GROUP BY ALL)
SELECT b.slot, b.weekday, b.zone, c.lat, c.lon, s.score,
       CAST(coalesce(cells.cell_trips, 0) AS BIGINT) AS cell_trips,
       CASE WHEN coalesce(cells.cell_trips, 0) > 0 THEN coalesce(cube.n, 0) / cells.cell_trips END AS zone_share
FROM b
JOIN s ON s.slot = b.slot AND s.weekday = b.weekday AND s.zone = b.zone
JOIN zoned_c30 c ON c.zone = b.zone
LEFT JOIN cells ON cells.slot = b.slot AND cells.weekday = b.weekday
LEFT JOIN cube ON cube.zone = b.zone AND cube.slot = b.slot AND cube.weekday = b.weekday
