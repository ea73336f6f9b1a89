SELECT event_time::DATE AS event_date, count(*) AS num_readings,
       count(DISTINCT car_id) AS num_cars,
       min(event_time) AS first_event, max(event_time) AS last_event,
       sum(speed)::BIGINT AS speed_sum, sum(rpm)::BIGINT AS rpm_sum
FROM readings GROUP BY ALL
