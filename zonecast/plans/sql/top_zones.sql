-- The three best zones of each cell, score descending then zone ascending.
WITH @USABLE(trip_records, trips)@,
@ZONES(trips, zoned)@,
cube AS (SELECT zone, slot, weekday, count(*) AS n FROM zoned GROUP BY ALL),
s AS (SELECT * FROM @SCORES(cube; [5.0])@)
SELECT slot, weekday, rank, zone, score FROM (
  SELECT slot, weekday, CAST(row_number() OVER (PARTITION BY slot, weekday ORDER BY score DESC, zone) AS INTEGER) AS rank, zone, score
  FROM s
) WHERE rank <= 3
