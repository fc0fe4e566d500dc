-- Distinct rows equal to no row of the first 80 % of rows by trip_id.
WITH r AS (
  SELECT *, row_number() OVER (ORDER BY trip_id) AS rn, count(*) OVER () AS n_all FROM trip_records
),
train AS (SELECT * EXCLUDE (rn, n_all) FROM r WHERE rn <= floor(0.8 * n_all))
SELECT trip_id FROM (SELECT * FROM trip_records EXCEPT SELECT * FROM train)
