WITH RECURSIVE links AS (
    SELECT DISTINCT car_id, driver_id FROM car_snapshots
), reached AS (
    SELECT DISTINCT car_id, car_id AS origin FROM links
    UNION
    SELECT b.car_id, origin
    FROM reached JOIN links a USING (car_id) JOIN links b USING (driver_id)
    WHERE b.car_id > origin
), members AS (
    SELECT car_id, min(origin) AS pool_id FROM reached GROUP BY car_id
), pools AS (
    SELECT pool_id, count(DISTINCT car_id) AS pool_cars, count(DISTINCT driver_id) AS pool_drivers
    FROM members JOIN links USING (car_id) GROUP BY pool_id
)
SELECT car_id, pool_id, pool_cars, pool_drivers FROM members JOIN pools USING (pool_id)
