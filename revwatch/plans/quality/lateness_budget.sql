WITH used AS (
    SELECT is_alert, max(epoch_us(event_time)) OVER (
               ORDER BY epoch_us(received_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) - epoch_us(event_time) AS lateness
    FROM judged_readings WHERE event_time <= received_at
)
SELECT delay_seconds, count(is_alert) AS num_readings,
       count(*) FILTER (lateness > delay_seconds * 1000000::BIGINT) AS late_readings,
       count(*) FILTER (lateness > delay_seconds * 1000000::BIGINT AND is_alert) AS late_alerts
FROM (SELECT unnest([0, 2, 10, 60, 600, 3600, 86400]) AS delay_seconds) LEFT JOIN used ON true
GROUP BY delay_seconds
