-- Calendar date, weekday name, fractional hour and two-hour slot of every row.
WITH p AS (SELECT trip_id, @PARSE(lpep_pickup_datetime)@ AS ts FROM trip_records)
SELECT trip_id,
       CAST(ts AS DATE) AS pickup_date,
       dayname(ts) AS weekday,
       hour(ts) + minute(ts) / 60.0 AS hours,
       CAST(hour(ts) // 2 + 1 AS INTEGER) AS slot
FROM p
