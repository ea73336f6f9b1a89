WITH counts AS (
    SELECT model_id, received_at::DATE AS day, speed // 20 AS band, count(*) AS n
    FROM readings_with_model WHERE speed BETWEEN 0 AND 199 GROUP BY ALL
), compared AS (
    SELECT d.model_id, d.day, c.band,
           sum(if(c.day = d.day, n, 0)) AS today, sum(if(c.day < d.day, n, 0)) AS earlier
    FROM (SELECT DISTINCT model_id, day FROM counts) d
    JOIN counts c ON c.model_id IS NOT DISTINCT FROM d.model_id AND c.day <= d.day
    GROUP BY ALL
), shares AS (
    SELECT *, abs(today / sum(today) OVER w - earlier / sum(earlier) OVER w) AS shift
    FROM compared WINDOW w AS (PARTITION BY model_id, day)
)
SELECT model_id, day AS received_date, sum(today)::BIGINT AS num_readings,
       sum(earlier)::BIGINT AS baseline_readings, sum(shift) / 2 AS distance
FROM shares GROUP BY ALL HAVING sum(earlier) > 0
