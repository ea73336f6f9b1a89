SELECT CASE grouping(brand_name, model_name) WHEN 0 THEN 'model' WHEN 1 THEN 'brand'
            ELSE 'fleet' END AS grain,
       brand_name, model_name, count(*) AS num_readings, count(*) FILTER (is_alert) AS num_alerts,
       count(DISTINCT car_id) AS num_cars, num_alerts / num_readings AS alert_rate
FROM judged_readings LEFT JOIN car_details USING (car_id)
GROUP BY ROLLUP (brand_name, model_name) HAVING count(*) > 0
