-- Silences of more than an hour between successive records of a vendor, and up to the end of the feed.
WITH steps AS (
  SELECT vendor_id, received_at AS silent_from,
         lead(received_at) OVER (PARTITION BY vendor_id ORDER BY received_at) AS silent_until,
         max(received_at) OVER () AS feed_end
  FROM trip_records)
SELECT vendor_id, silent_from, silent_until,
       date_diff('microsecond', silent_from, coalesce(silent_until, feed_end)) / 60e6 AS minutes
FROM steps WHERE minutes > 60
