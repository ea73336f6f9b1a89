SELECT car_id, message_id, taken_at AS event_time, speed, rpm, gear, driver_id,
       carries_alert AS alerting
FROM enriched_records WHERE is_timely AND car_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY car_id ORDER BY taken_at DESC, message_id DESC) = 1
