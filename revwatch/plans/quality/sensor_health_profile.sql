WITH measured AS (
    SELECT received_at, 'speed' AS sensor, speed AS v, 0 AS lowest, 199 AS highest FROM readings
    UNION ALL SELECT received_at, 'rpm', rpm, 0, 7999 FROM readings
    UNION ALL SELECT received_at, 'gear', gear, 1, 7 FROM readings
)
SELECT received_at::DATE AS received_date, sensor, count(*) AS num_readings,
       count(*) FILTER (v IS NULL) AS num_null,
       count(*) FILTER (v < lowest) AS num_below,
       count(*) FILTER (v > highest) AS num_above,
       min(v) AS min_value, max(v) AS max_value,
       avg(v) FILTER (v BETWEEN lowest AND highest) AS valid_mean,
       stddev_pop(v) FILTER (v BETWEEN lowest AND highest) AS valid_stddev
FROM measured GROUP BY ALL
