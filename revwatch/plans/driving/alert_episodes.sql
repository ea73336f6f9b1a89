WITH numbered AS (
    SELECT *, count(*) FILTER (gap > 10000000 OR NOT previous_is_alert)
                  OVER (PARTITION BY car_id ORDER BY event_time) AS episode
    FROM track_steps WHERE is_alert
)
SELECT car_id, min(event_time) AS episode_start, max(event_time) AS episode_end,
       count(*) AS num_alerts, max(speed) AS maximum_speed, max(rpm) AS maximum_rpm
FROM numbered GROUP BY car_id, episode
