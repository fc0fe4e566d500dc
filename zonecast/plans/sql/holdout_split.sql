-- First 80 % of rows by trip_id train; the first 2 % of distinct other rows are the holdout.
WITH r AS (
  SELECT *, row_number() OVER (ORDER BY trip_id) AS rn, count(*) OVER () AS n_all FROM trip_records
),
train AS (SELECT * EXCLUDE (rn, n_all) FROM r WHERE rn <= floor(0.8 * n_all)),
rest AS (SELECT * FROM trip_records EXCEPT SELECT * FROM train),
hold AS (
  SELECT trip_id FROM (SELECT trip_id, row_number() OVER (ORDER BY trip_id) AS hn FROM rest)
  WHERE hn <= (SELECT floor(0.02 * count(*)) FROM trip_records)
)
SELECT trip_id, 'train' AS split FROM train
UNION ALL
SELECT trip_id, 'holdout' AS split FROM hold
