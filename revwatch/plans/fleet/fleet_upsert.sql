WITH t AS (
    SELECT * FROM cars
    QUALIFY row_number() OVER (
        PARTITION BY car_id
        ORDER BY driver_id DESC NULLS LAST, model_id DESC NULLS LAST, color_id DESC NULLS LAST) = 1
), s AS (
    SELECT * FROM listed_cars WHERE loaded_at = (SELECT max(loaded_at) FROM car_snapshots)
)
SELECT coalesce(s.car_id, t.car_id) AS car_id,
       if(s.car_id IS NULL, t.driver_id, s.driver_id) AS driver_id,
       if(s.car_id IS NULL, t.model_id, s.model_id) AS model_id,
       if(s.car_id IS NULL, t.color_id, s.color_id) AS color_id,
       CASE WHEN t.car_id IS NULL THEN 'inserted'
            WHEN s.car_id IS NULL THEN 'retired'
            WHEN (s.driver_id, s.model_id, s.color_id)
                 IS DISTINCT FROM (t.driver_id, t.model_id, t.color_id) THEN 'updated'
            ELSE 'kept' END AS outcome
FROM t FULL JOIN s ON s.car_id = t.car_id
