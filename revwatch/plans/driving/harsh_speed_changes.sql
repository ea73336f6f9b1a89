SELECT reading_id, car_id, event_time, previous_speed, speed,
       (speed::BIGINT - previous_speed) * 1000000 / gap AS change_per_second
FROM track_steps
WHERE speed BETWEEN 0 AND 199 AND previous_speed BETWEEN 0 AND 199
  AND gap BETWEEN 1000000 AND 10000000
  AND abs(speed::BIGINT - previous_speed) * 1000000 >= 10 * gap
