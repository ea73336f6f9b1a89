WITH dated AS (
    SELECT reading_id, car_id, event_time,
           (SELECT max(loaded_at) FROM numbered_loads WHERE loaded_at <= event_time) AS loaded_at
    FROM readings
)
SELECT reading_id, car_id, event_time, loaded_at, driver_id::VARCHAR AS driver_id,
       car_brand AS brand_name, car_model AS model_name, color_name
FROM dated
LEFT JOIN listed_cars USING (car_id, loaded_at)
LEFT JOIN car_models USING (model_id)
LEFT JOIN car_colors USING (color_id)
