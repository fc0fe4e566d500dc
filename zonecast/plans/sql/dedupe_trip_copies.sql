-- One row per trip_id with all its columns.
SELECT DISTINCT ON (trip_id) * FROM trip_records ORDER BY trip_id
