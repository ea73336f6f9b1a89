WITH counted AS (
    SELECT *, date_trunc('minute', event_time) AS minute_start,
           count(gear) OVER (PARTITION BY car_id, minute_start, gear) AS gear_count
    FROM tracks
)
SELECT car_id, minute_start, count(*) AS num_readings, count(*) FILTER (is_alert) AS num_alerts,
       first(speed ORDER BY event_time) FILTER (speed IS NOT NULL) AS first_speed,
       last(speed ORDER BY event_time) FILTER (speed IS NOT NULL) AS last_speed,
       max(speed) AS maximum_speed, avg(speed) AS mean_speed, avg(rpm) AS mean_rpm,
       first(gear ORDER BY gear_count DESC, gear) AS main_gear
FROM counted GROUP BY car_id, minute_start
