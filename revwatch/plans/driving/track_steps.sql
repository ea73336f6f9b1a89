-- Each track reading beside the one before it; gap is in microseconds.
SELECT *, epoch_us(event_time) - epoch_us(lag(event_time) OVER w) AS gap,
       lag(speed) OVER w AS previous_speed, lag(rpm) OVER w AS previous_rpm,
       lag(gear) OVER w AS previous_gear, lag(is_alert) OVER w AS previous_is_alert
FROM tracks WINDOW w AS (PARTITION BY car_id ORDER BY event_time)
