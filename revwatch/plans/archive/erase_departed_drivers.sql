WITH departed AS (
    SELECT driver_id FROM car_snapshots GROUP BY driver_id
    HAVING max(loaded_at) < (SELECT max(loaded_at) FROM car_snapshots)
), dated AS (
    SELECT * FROM readings
    ASOF LEFT JOIN (SELECT DISTINCT loaded_at FROM car_snapshots) ON received_at >= loaded_at
)
SELECT * EXCLUDE (loaded_at), received_at::DATE AS received_date
FROM dated ANTI JOIN (FROM car_snapshots JOIN departed USING (driver_id)) USING (car_id, loaded_at)
