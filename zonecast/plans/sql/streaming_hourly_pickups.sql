-- Distinct trips per pickup hour, late records in their own hour.
WITH t AS (
  SELECT DISTINCT ON (trip_id) trip_id, @PARSE(lpep_pickup_datetime)@ AS ts FROM trip_records ORDER BY trip_id
)
SELECT date_trunc('hour', ts) AS hour_start, count(*) AS n_trips FROM t WHERE ts IS NOT NULL GROUP BY 1
