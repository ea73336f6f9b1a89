SELECT message_id, m.car_id, model_id, speed, rpm, gear, coalesce(l.rpm_limit, 6000) AS rpm_limit
FROM sensor_records m
LEFT JOIN model_of_car c ON c.car_id = m.car_id
LEFT JOIN model_rpm_limits l USING (model_id)
WHERE speed >= 120 AND rpm >= coalesce(l.rpm_limit, 6000) AND gear <> round(speed / 30)
