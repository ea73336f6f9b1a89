-- The readings of both tables, each with the verdict on its clock and the offset that repairs it.
WITH lagged AS (
    SELECT *, if(car_id IS NULL, NULL, epoch_us(received_at) - epoch_us(event_time)) AS lag_us
    FROM (SELECT 'readings' AS source, * FROM readings
          UNION ALL BY NAME SELECT 'logger_readings' AS source, * FROM logger_readings)
), stepped AS (
    SELECT *, lag_us - lag(lag_us) OVER (PARTITION BY source, car_id ORDER BY lag_us) AS step
    FROM lagged WHERE lag_us NOT BETWEEN 0 AND 60000000
), banded AS (
    SELECT *, count(*) FILTER (step > 1000000) OVER (PARTITION BY source, car_id ORDER BY lag_us) AS band
    FROM stepped
), paused AS (
    SELECT *, epoch_us(received_at) - lag(epoch_us(received_at)) OVER arrivals AS pause
    FROM banded WINDOW arrivals AS (PARTITION BY source, car_id, band ORDER BY received_at)
), grouped AS (
    SELECT *, count(*) FILTER (pause > 300000000) OVER arrivals AS spell
    FROM paused WINDOW arrivals AS (PARTITION BY source, car_id, band ORDER BY received_at)
), judged AS (
    SELECT source, reading_id, min(lag_us) OVER episode AS least_lag,
           CASE WHEN least_lag < 0 THEN 'ahead'
                WHEN least_lag > 30 * 86400000000 THEN 'reset'
                WHEN count(DISTINCT event_time) OVER episode >= 10
                     AND max(lag_us) OVER episode - least_lag <= 5000000 THEN 'slow'
                ELSE 'late' END AS finding
    FROM grouped WINDOW episode AS (PARTITION BY source, car_id, band, spell)
)
SELECT source, reading_id, car_id, event_time, received_at,
       coalesce(finding, if(lag_us IS NULL, 'unknown', 'ok')) AS verdict,
       if(finding <> 'late', least_lag, 0) AS offset_us
FROM lagged LEFT JOIN judged USING (source, reading_id)
