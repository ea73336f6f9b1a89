WITH causes AS (
    SELECT event_id, count(*) FILTER (carries_alert) AS due
    FROM enriched_records WHERE event_id <> '' GROUP BY ALL
), sent AS (
    SELECT event_id, count(*) AS n FROM alert_records GROUP BY ALL
)
SELECT event_id, due, coalesce(n, 0) AS delivered,
       CASE WHEN delivered = due THEN 'ok' WHEN delivered < due THEN 'missing'
            WHEN due = 0 THEN 'spurious' ELSE 'repeated' END AS status
FROM causes LEFT JOIN sent USING (event_id)
WHERE due > 0 OR n > 0
