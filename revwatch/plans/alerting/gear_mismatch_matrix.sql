SELECT model_id, round(speed / 30)::INT AS expected_gear, gear, count(*) AS num_readings,
       count(*) / sum(count(*)) OVER (PARTITION BY model_id, expected_gear) AS share,
       avg(rpm) AS mean_rpm
FROM readings_with_model WHERE speed IS NOT NULL AND gear IS NOT NULL
GROUP BY model_id, expected_gear, gear
