SELECT *, count(*) OVER copies AS deliveries,
       count(DISTINCT (event_time, car_id, speed, rpm, gear)) OVER copies > 1 AS conflicting
FROM readings WHERE event_id <> ''
WINDOW copies AS (PARTITION BY event_id)
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at, reading_id) = 1
UNION ALL
SELECT *, 1, false FROM readings WHERE event_id IS NULL OR event_id = ''
