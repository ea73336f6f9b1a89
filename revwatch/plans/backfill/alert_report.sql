SELECT date_trunc('minute', event_time) AS window_start,
       window_start + INTERVAL 1 MINUTE AS window_end,
       count(*) AS num_of_rows,
       count(*) FILTER (color_name = 'Black') AS num_of_black,
       count(*) FILTER (color_name = 'White') AS num_of_white,
       count(*) FILTER (color_name = 'Silver') AS num_of_silver,
       max(speed) AS maximum_speed, max(gear) AS maximum_gear, max(rpm) AS maximum_rpm
FROM detect_alerts WHERE event_time IS NOT NULL GROUP BY window_start
