WITH placed AS (
    SELECT *, date_trunc('minute', taken_at) - to_minutes(unnest([0, 1, 2, 3, 4])) AS window_start
    FROM enriched_records WHERE is_timely
)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, brand_name,
       count(*) AS num_readings, count(*) FILTER (carries_alert) AS num_alerts,
       num_alerts / num_readings AS alert_rate
FROM placed GROUP BY window_start, brand_name
