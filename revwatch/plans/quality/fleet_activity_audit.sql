SELECT coalesce(r.car_id, c.car_id) AS car_id,
       CASE WHEN c.car_id IS NULL THEN 'unregistered' WHEN r.car_id IS NULL THEN 'silent'
            ELSE 'active' END AS status,
       count(reading_id) AS num_readings,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM (SELECT * FROM readings WHERE car_id IS NOT NULL) r
FULL JOIN (SELECT DISTINCT car_id FROM cars) c ON c.car_id = r.car_id
GROUP BY ALL
