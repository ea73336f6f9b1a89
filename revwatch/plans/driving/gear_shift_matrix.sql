SELECT model_id, previous_gear AS from_gear, gear AS to_gear,
       count(*) AS num_shifts, count(DISTINCT car_id) AS num_cars,
       avg(previous_speed) FILTER (previous_speed BETWEEN 0 AND 199) AS mean_speed,
       avg(previous_rpm) FILTER (previous_rpm BETWEEN 0 AND 7999) AS mean_rpm
FROM track_steps LEFT JOIN model_of_car USING (car_id)
WHERE gap <= 10000000 AND gear <> previous_gear
  AND gear BETWEEN 1 AND 7 AND previous_gear BETWEEN 1 AND 7
GROUP BY ALL
