SELECT reading_id, car_id, event_time,
       count(*) OVER w AS prior_readings, count(*) FILTER (is_alert) OVER w AS prior_alerts,
       min(speed) OVER w AS prior_min_speed, avg(speed) OVER w AS prior_mean_speed,
       max(rpm) OVER w AS prior_max_rpm
FROM tracks
WINDOW w AS (PARTITION BY car_id ORDER BY epoch_us(event_time)
             RANGE BETWEEN 30000000 PRECEDING AND 1 PRECEDING)
QUALIFY is_alert
