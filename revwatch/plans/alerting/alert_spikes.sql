WITH per_minute AS (
    SELECT date_trunc('minute', event_time) AS window_start,
           count(*) AS num_alerts, count(DISTINCT car_id) AS num_cars
    FROM judged_readings WHERE is_alert AND event_time IS NOT NULL GROUP BY ALL
)
SELECT window_start, num_alerts,
       coalesce(sum(num_alerts) OVER (ORDER BY window_start
           RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING), 0)::BIGINT
           AS previous_hour_alerts,
       num_cars
FROM per_minute QUALIFY num_alerts >= 10 AND 20 * num_alerts > previous_hour_alerts
