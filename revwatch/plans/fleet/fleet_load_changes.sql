SELECT l.loaded_at, coalesce(n.car_id, o.car_id) AS car_id,
       CASE WHEN o.car_id IS NULL THEN 'added' WHEN n.car_id IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type,
       o.driver_id AS old_driver_id, n.driver_id AS new_driver_id,
       o.model_id AS old_model_id, n.model_id AS new_model_id,
       o.color_id AS old_color_id, n.color_id AS new_color_id
FROM listed_cars o
FULL JOIN listed_cars n ON n.car_id = o.car_id AND n.load_no = o.load_no + 1
JOIN numbered_loads l ON l.load_no = coalesce(n.load_no, o.load_no + 1)
WHERE l.load_no > 1
  AND (o.car_id, o.driver_id, o.model_id, o.color_id)
      IS DISTINCT FROM (n.car_id, n.driver_id, n.model_id, n.color_id)
