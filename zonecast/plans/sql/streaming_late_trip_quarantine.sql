-- One decision per distinct trip: minutes from dropoff to arrival, late past 60.
WITH d AS (
  SELECT DISTINCT ON (trip_id) trip_id, store_and_fwd_flag,
         date_diff('microsecond', @PARSE(lpep_dropoff_datetime)@, received_at) / 60000000.0 AS delay_minutes
  FROM trip_records ORDER BY trip_id
)
SELECT trip_id, store_and_fwd_flag, delay_minutes, coalesce(delay_minutes > 60, false) AS late FROM d
