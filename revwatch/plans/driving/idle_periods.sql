WITH numbered AS (
    SELECT *, count(*) FILTER (
        (gap <= 10000000 AND previous_speed = 0 AND previous_rpm BETWEEN 1 AND 7999) IS NOT TRUE
    ) OVER (PARTITION BY car_id ORDER BY event_time) AS run
    FROM track_steps WHERE speed = 0 AND rpm BETWEEN 1 AND 7999
)
SELECT car_id, min(event_time) AS idle_start, max(event_time) AS idle_end,
       count(*) AS num_readings, max(rpm) AS maximum_rpm,
       epoch_us(idle_end) - epoch_us(idle_start) AS duration_us
FROM numbered GROUP BY car_id, run HAVING duration_us >= 10000000
