SELECT car_id, min(model_id) AS model_id FROM cars GROUP BY car_id
