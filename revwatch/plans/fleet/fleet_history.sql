WITH islands AS (
    SELECT *, load_no - row_number() OVER (
        PARTITION BY car_id, driver_id, model_id, color_id ORDER BY load_no) AS island
    FROM listed_cars
), periods AS (
    SELECT car_id, driver_id, model_id, color_id,
           min(loaded_at) AS valid_from, max(load_no) AS last_load_no
    FROM islands GROUP BY car_id, driver_id, model_id, color_id, island
)
SELECT car_id, row_number() OVER (PARTITION BY car_id ORDER BY valid_from)::INT AS version,
       driver_id, model_id, color_id, valid_from, l.loaded_at AS valid_to
FROM periods LEFT JOIN numbered_loads l ON l.load_no = last_load_no + 1
