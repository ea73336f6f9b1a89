SELECT reading_id, event_id, event_time, car_id, speed, rpm, gear,
       driver_id, brand_name, model_name, color_name, round(speed / 30)::INT AS expected_gear
FROM readings LEFT JOIN car_details USING (car_id)
