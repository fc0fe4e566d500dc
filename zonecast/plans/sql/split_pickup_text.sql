-- Date part before the first space, time part between the first and second space.
SELECT trip_id,
       split_part(lpep_pickup_datetime, ' ', 1) AS date_part,
       CASE WHEN strpos(lpep_pickup_datetime, ' ') > 0
            THEN split_part(lpep_pickup_datetime, ' ', 2) END AS time_part
FROM trip_records
