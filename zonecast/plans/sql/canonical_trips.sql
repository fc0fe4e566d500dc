-- Every trip row, copies included, with the pickup text parsed.
SELECT trip_id,
       CAST(@PARSE(lpep_pickup_datetime)@ AS TIMESTAMP) AS pickup_ts,
       pickup_longitude AS lon,
       pickup_latitude AS lat,
       improvement_surcharge AS surcharge
FROM trip_records
