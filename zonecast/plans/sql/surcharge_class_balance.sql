-- Share of each label among each labelled file's distinct trips.
WITH t AS (
  SELECT 'trip_records' AS source, improvement_surcharge AS label FROM (SELECT DISTINCT ON (trip_id) * FROM trip_records)
  UNION ALL
  SELECT 'surcharge_train_trips', improvement_surcharge FROM (SELECT DISTINCT ON (trip_id) * FROM surcharge_train_trips)
  UNION ALL
  SELECT 'surcharge_test_trips', improvement_surcharge FROM (SELECT DISTINCT ON (trip_id) * FROM surcharge_test_trips)
)
SELECT source, label, count(*) AS n_trips, count(*) / sum(count(*)) OVER (PARTITION BY source) AS share FROM t GROUP BY source, label
