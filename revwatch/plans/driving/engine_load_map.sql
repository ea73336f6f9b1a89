SELECT model_id, previous_gear AS gear, previous_rpm // 500 * 500 AS rpm_band,
       sum(gap)::BIGINT AS duration_us,
       sum(gap) / sum(sum(gap)) OVER (PARTITION BY model_id) AS time_share
FROM track_steps LEFT JOIN model_of_car USING (car_id)
WHERE gap <= 10000000 AND previous_rpm BETWEEN 0 AND 7999 AND previous_gear BETWEEN 1 AND 7
GROUP BY model_id, previous_gear, rpm_band
