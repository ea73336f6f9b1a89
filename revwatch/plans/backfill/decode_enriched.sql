SELECT message_id, event_id, event_time, car_id, speed, rpm, gear,
       driver_id, brand_name, model_name, color_name, expected_gear,
       NOT (is_blank OR is_object) OR reading_mistyped OR expected_gear_mistyped AS corrupt
FROM enriched_records
