SELECT * FROM readings LEFT JOIN model_of_car USING (car_id)
