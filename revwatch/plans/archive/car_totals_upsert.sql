SELECT car_id, count(*) AS num_readings, count(*) FILTER (is_alert) AS num_alerts,
       max(speed) AS maximum_speed, avg(speed) AS mean_speed, max(event_time) AS last_event,
       CASE WHEN min(received_at) >= TIMESTAMP '2024-02-28' THEN 'inserted'
            WHEN max(received_at) < TIMESTAMP '2024-02-28' THEN 'kept'
            ELSE 'updated' END AS outcome
FROM judged_readings WHERE car_id IS NOT NULL GROUP BY car_id
