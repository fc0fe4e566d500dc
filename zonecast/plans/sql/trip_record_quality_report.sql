-- Rows failing each defect check and their share of all rows.
WITH p AS (
  SELECT *, @PARSE(lpep_pickup_datetime)@ AS pickup_ts, @PARSE(lpep_dropoff_datetime)@ AS dropoff_ts
  FROM trip_records
),
c AS (
  SELECT count(*) AS n_all,
         count(*) - count(DISTINCT trip_id) AS repeated_copy,
         count(*) FILTER (WHERE lpep_pickup_datetime IS NULL) AS null_pickup,
         count(*) FILTER (WHERE lpep_pickup_datetime IS NOT NULL AND pickup_ts IS NULL) AS bad_pickup,
         count(*) FILTER (WHERE pickup_ts < TIMESTAMP '2025-06-01 00:00:00' OR pickup_ts >= TIMESTAMP '2025-07-01 00:00:00') AS pickup_outside_span,
         count(*) FILTER (WHERE pickup_longitude IS NULL OR pickup_latitude IS NULL) AS null_coordinate,
         count(*) FILTER (WHERE pickup_longitude = 0 AND pickup_latitude = 0) AS zero_coordinate,
         count(*) FILTER (WHERE improvement_surcharge IS NULL) AS null_surcharge,
         count(*) FILTER (WHERE improvement_surcharge IS NOT NULL AND improvement_surcharge NOT IN (0.3::DOUBLE, 0.0::DOUBLE, -0.3::DOUBLE)) AS unlisted_surcharge,
         count(*) FILTER (WHERE received_at > dropoff_ts + INTERVAL 60 MINUTE) AS late_arrival
  FROM p
)
SELECT check_name, CAST(n_rows AS BIGINT) AS n_rows, n_rows / n_all AS share
FROM c UNPIVOT (n_rows FOR check_name IN (repeated_copy, null_pickup, bad_pickup, pickup_outside_span,
                                           null_coordinate, zero_coordinate, null_surcharge,
                                           unlisted_surcharge, late_arrival))
