-- Requests per channel and asked slot, answered (usable slot and weekday) or rejected.
WITH r AS (
  SELECT channel, slot,
         slot BETWEEN 1 AND 12
         AND lower(trim(weekday, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)))
             IN ('monday', 'tuesday', 'wednesday', 'thursday', 'friday', 'saturday', 'sunday') AS ok
  FROM demand_requests
)
SELECT channel, slot, count(*) AS n_requests,
       count(*) FILTER (WHERE coalesce(ok, false)) AS n_answered,
       count(*) FILTER (WHERE NOT coalesce(ok, false)) AS n_rejected
FROM r GROUP BY channel, slot
