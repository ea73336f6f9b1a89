WITH alerts AS (
    SELECT taken_at, speed, rpm, gear, c.color_name
    FROM sensor_records m LEFT JOIN car_details c USING (car_id)
    WHERE speed >= 120 AND rpm >= 6000 AND gear <> round(speed / 30) AND taken_at IS NOT NULL
)
SELECT date_trunc('minute', taken_at) AS window_start,
       window_start + INTERVAL 1 MINUTE AS window_end,
       count(*) AS num_of_rows,
       count(*) FILTER (color_name = 'Black') AS num_of_black,
       count(*) FILTER (color_name = 'White') AS num_of_white,
       count(*) FILTER (color_name = 'Silver') AS num_of_silver,
       max(speed) AS maximum_speed, max(gear) AS maximum_gear, max(rpm) AS maximum_rpm
FROM alerts GROUP BY window_start
