-- Each car once per load, with the load's number.
SELECT *, dense_rank() OVER (ORDER BY loaded_at) AS load_no
FROM car_snapshots
QUALIFY row_number() OVER (
    PARTITION BY loaded_at, car_id
    ORDER BY driver_id DESC NULLS LAST, model_id DESC NULLS LAST, color_id DESC NULLS LAST) = 1
