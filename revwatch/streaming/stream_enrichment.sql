SELECT event_id, event_time, m.car_id, speed, rpm, gear,
       c.driver_id, c.brand_name, c.model_name, c.color_name,
       round(speed / 30)::INT AS expected_gear
FROM sensor_records m LEFT JOIN car_details c ON c.car_id = m.car_id
