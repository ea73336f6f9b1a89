WITH RECURSIVE track AS MATERIALIZED (
    SELECT *, epoch_us(event_time) AS time_us,
           count(*) OVER (PARTITION BY car_id, date_trunc('minute', event_time)) > 31
           OR time_us - lag(time_us) OVER (PARTITION BY car_id ORDER BY time_us) < 1000000 AS crowded
    FROM tracks
), pairs AS (
    SELECT a.reading_id AS earlier, b.reading_id AS later, abs(a.speed::BIGINT - b.speed) AS change,
           (b.time_us - a.time_us + 20000) // 2000000 AS periods
    FROM track a JOIN track b
      ON a.car_id = b.car_id AND b.time_us BETWEEN a.time_us + 1980000 AND a.time_us + 10020000
    WHERE (b.time_us - a.time_us + 20000) % 2000000 <= 40000
), links AS MATERIALIZED (
    SELECT earlier, later FROM pairs
    QUALIFY row_number() OVER (PARTITION BY earlier ORDER BY periods, change NULLS LAST, later) = 1
        AND row_number() OVER (PARTITION BY later ORDER BY periods, change NULLS LAST, earlier) = 1
), strands AS (
    SELECT reading_id, reading_id AS strand_id FROM track ANTI JOIN links ON later = reading_id
    UNION ALL SELECT later, strand_id FROM strands JOIN links ON earlier = reading_id
)
SELECT reading_id, car_id, event_time, bool_or(crowded IS TRUE) OVER (PARTITION BY car_id) AS shared,
       strand_id, count(*) OVER (PARTITION BY strand_id) AS strand_readings
FROM track JOIN strands USING (reading_id)
