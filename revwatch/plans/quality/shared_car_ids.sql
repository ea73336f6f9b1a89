WITH per_minute AS (
    SELECT car_id, date_trunc('minute', event_time) AS minute_start,
           round(count(*) / 30)::BIGINT AS devices
    FROM tracks GROUP BY ALL
)
SELECT car_id, count(*) AS shared_minutes, max(devices) AS peak_devices,
       min(minute_start) AS first_minute, max(minute_start) AS last_minute
FROM per_minute WHERE devices >= 2 GROUP BY car_id
