WITH flags AS (
    SELECT car_id, count(*) AS car_rows,
           count(DISTINCT (driver_id, c.model_id, c.color_id)) < count(*) AS repeated_row,
           count(DISTINCT (driver_id, c.model_id, c.color_id)) > 1 AS conflicting_rows,
           bool_or(driver_id IS NULL) AS no_driver,
           bool_or(m.model_id IS NULL) AS unknown_model,
           bool_or(k.color_id IS NULL) AS unknown_color
    FROM cars c
    LEFT JOIN car_models m ON m.model_id = c.model_id
    LEFT JOIN car_colors k ON k.color_id = c.color_id
    GROUP BY car_id
)
SELECT car_id, problem, car_rows
FROM flags UNPIVOT (found FOR problem IN (
    repeated_row, conflicting_rows, no_driver, unknown_model, unknown_color))
WHERE found
