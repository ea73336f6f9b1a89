WITH gaps AS (
    SELECT *, epoch_us(taken_at)
              - lag(epoch_us(taken_at)) OVER (PARTITION BY car_id ORDER BY taken_at) AS gap
    FROM sensor_records WHERE is_timely AND car_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > 300000000)
                  OVER (PARTITION BY car_id ORDER BY taken_at) AS drive
    FROM gaps
)
SELECT car_id, min(taken_at) AS drive_start, max(taken_at) AS drive_end, count(*) AS num_messages,
       max(speed) AS maximum_speed, max(rpm) AS maximum_rpm
FROM numbered GROUP BY car_id, drive
