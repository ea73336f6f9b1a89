SELECT message_id, received_at::DATE AS received_date, event_id, taken_at AS event_time,
       car_id, speed, rpm, gear, driver_id, brand_name, model_name, color_name, expected_gear
FROM alert_records
