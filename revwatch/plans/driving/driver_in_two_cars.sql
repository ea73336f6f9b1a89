SELECT driver_id, date_trunc('minute', event_time) AS minute_start,
       count(DISTINCT car_id) AS num_cars,
       min(car_id) AS lowest_car_id, max(car_id) AS highest_car_id
FROM readings JOIN cars USING (car_id)
WHERE speed BETWEEN 1 AND 199 AND event_time IS NOT NULL AND driver_id IS NOT NULL
GROUP BY ALL HAVING num_cars >= 2
