SELECT reading_id, event_time::DATE AS event_date, car_id, speed, rpm, gear,
       if(event_date = DATE '2024-02-27', 110, 120) AS min_speed,
       if(event_date = DATE '2024-02-27', 6500, 6000) AS min_rpm
FROM judged_readings
WHERE event_time IS NOT NULL AND wrong_gear AND speed >= min_speed AND rpm >= min_rpm
