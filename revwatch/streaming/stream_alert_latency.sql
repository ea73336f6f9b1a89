SELECT e.message_id AS enriched_message_id, a.message_id AS alert_message_id, e.event_id,
       epoch_us(a.received_at) - epoch_us(e.received_at) AS latency_us
FROM enriched_records e
LEFT JOIN alert_records a ON a.event_id = e.event_id AND a.event_id <> ''
     AND a.received_at BETWEEN e.received_at AND e.received_at + INTERVAL 120 SECOND
WHERE e.carries_alert
