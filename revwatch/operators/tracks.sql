SELECT * FROM judged_readings
WHERE car_id IS NOT NULL AND event_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY car_id, event_time ORDER BY reading_id) = 1
