SELECT event_time::DATE AS event_date,
       count(DISTINCT nullif(event_id, ''))
           + count(DISTINCT reading_id) FILTER (nullif(event_id, '') IS NULL) AS distinct_alerts,
       count(DISTINCT reading_id) AS alert_readings,
       count(*) AS counted_alerts
FROM detect_alerts GROUP BY ALL
