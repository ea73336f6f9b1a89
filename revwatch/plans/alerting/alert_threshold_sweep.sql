WITH limits AS (
    SELECT min_speed, unnest([5000, 5500, 6000, 6500, 7000]) AS min_rpm
    FROM (SELECT unnest([100, 110, 120, 130, 140, 150, 160]) AS min_speed)
)
SELECT min_speed, min_rpm, count(reading_id) AS num_alerts, count(DISTINCT car_id) AS num_cars
FROM limits LEFT JOIN judged_readings ON speed >= min_speed AND rpm >= min_rpm AND wrong_gear
GROUP BY ALL
