SELECT message_id, event_id, taken_at AS event_time, car_id, speed, rpm, gear, received_at
FROM alert_records WHERE is_timely
QUALIFY nullif(event_id, '') IS NULL
     OR row_number() OVER (PARTITION BY event_id, taken_at ORDER BY received_at, message_id) = 1
