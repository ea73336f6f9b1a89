SELECT message_id, event_id, event_time, car_id, speed, rpm, gear,
       NOT (is_blank OR is_object) OR reading_mistyped AS corrupt
FROM sensor_records
