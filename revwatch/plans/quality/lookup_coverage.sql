SELECT received_at::DATE AS received_date,
       count(DISTINCT reading_id) AS num_readings,
       count(*) FILTER (r.car_id IS NULL) AS no_car_id,
       count(*) FILTER (r.car_id IS NOT NULL AND c.car_id IS NULL) AS unknown_car,
       count(*) AS enriched_rows,
       count(*) FILTER (driver_id IS NULL) AS no_driver,
       count(*) FILTER (brand_name IS NULL) AS no_brand,
       count(*) FILTER (color_name IS NULL) AS no_color
FROM readings r LEFT JOIN car_details c ON c.car_id = r.car_id
GROUP BY ALL
