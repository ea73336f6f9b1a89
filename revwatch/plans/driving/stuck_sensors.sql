WITH numbered AS (
    SELECT *, count(*) FILTER (
        (speed = previous_speed AND rpm = previous_rpm AND gear = previous_gear) IS NOT TRUE
    ) OVER (PARTITION BY car_id ORDER BY event_time) AS run
    FROM track_steps
)
SELECT car_id, min(event_time) AS run_start, max(event_time) AS run_end,
       count(*) AS num_readings, speed, rpm, gear
FROM numbered WHERE speed > 0
GROUP BY car_id, run, speed, rpm, gear HAVING count(*) >= 5
