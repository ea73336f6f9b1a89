WITH counted AS (
    SELECT *, date_trunc('minute', taken_at) AS window_start,
           CASE WHEN received_at < TIMESTAMP '2024-03-01 23:00:30' THEN 1
                WHEN received_at < TIMESTAMP '2024-03-02 00:55:30' THEN 2 ELSE 3 END AS delivery
    FROM alert_records WHERE taken_at IS NOT NULL
)
SELECT changed.delivery, changed.window_start,
       changed.window_start + INTERVAL 1 MINUTE AS window_end,
       count(*) AS num_of_rows,
       count(*) FILTER (color_name = 'Black') AS num_of_black,
       count(*) FILTER (color_name = 'White') AS num_of_white,
       count(*) FILTER (color_name = 'Silver') AS num_of_silver,
       max(speed) AS maximum_speed, max(gear) AS maximum_gear, max(rpm) AS maximum_rpm
FROM (SELECT DISTINCT delivery, window_start FROM counted) changed
JOIN counted c ON c.window_start = changed.window_start AND c.delivery <= changed.delivery
GROUP BY changed.delivery, changed.window_start
