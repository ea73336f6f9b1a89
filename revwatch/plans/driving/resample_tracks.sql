WITH candidates AS (
    SELECT *, time_bucket(INTERVAL 2 SECOND, event_time)
                  + to_seconds(unnest([0, 2, 4, 6, 8, 10])) AS grid_time
    FROM tracks
)
SELECT car_id, grid_time, reading_id, epoch_us(grid_time) - epoch_us(event_time) AS age_us,
       speed, rpm, gear
FROM candidates WHERE age_us BETWEEN 0 AND 9999999
QUALIFY row_number() OVER (PARTITION BY car_id, grid_time ORDER BY event_time DESC) = 1
