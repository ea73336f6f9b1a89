SELECT car_id, driver_id::VARCHAR AS driver_id,
       car_brand AS brand_name, car_model AS model_name, color_name
FROM cars LEFT JOIN car_models USING (model_id) LEFT JOIN car_colors USING (color_id)
