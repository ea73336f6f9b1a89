WITH counts AS (
    SELECT event_time::DATE AS event_date, color_name,
           count(*) AS num_readings, count(*) FILTER (is_alert) AS num_alerts
    FROM judged_readings LEFT JOIN car_details USING (car_id)
    WHERE event_time IS NOT NULL GROUP BY ALL
)
SELECT *, num_alerts / num_readings AS alert_rate,
       num_alerts / nullif(sum(num_alerts) OVER (PARTITION BY event_date), 0) AS share_of_alerts
FROM counts
