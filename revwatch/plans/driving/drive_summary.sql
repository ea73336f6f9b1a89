WITH numbered AS (
    SELECT *, count(*) FILTER (gap > 300000000)
                  OVER (PARTITION BY car_id ORDER BY event_time) AS drive
    FROM track_steps
)
SELECT car_id, min(event_time) AS drive_start, max(event_time) AS drive_end,
       count(*) AS num_readings, count(*) FILTER (is_alert) AS num_alerts,
       max(speed) FILTER (speed BETWEEN 0 AND 199) AS maximum_speed,
       sum(CASE WHEN gap <= 300000000 AND speed BETWEEN 0 AND 199
                     AND previous_speed BETWEEN 0 AND 199
                THEN (speed + previous_speed) / 2 * gap / 3600000000 ELSE 0 END) AS distance
FROM numbered GROUP BY car_id, drive
