WITH fleets AS (
    SELECT 1 AS fleet_version, * FROM cars
    UNION ALL
    SELECT 2, * EXCLUDE (loaded_at) FROM car_snapshots
    WHERE loaded_at = (SELECT max(loaded_at) FROM car_snapshots)
), versioned AS (
    SELECT message_id, event_id, car_id,
           if(received_at >= (SELECT max(loaded_at) FROM car_snapshots), 2, 1) AS fleet_version
    FROM sensor_records
)
SELECT message_id, m.fleet_version, event_id, m.car_id, driver_id::VARCHAR AS driver_id,
       car_brand AS brand_name, car_model AS model_name, color_name
FROM versioned m
LEFT JOIN fleets f ON f.fleet_version = m.fleet_version AND f.car_id = m.car_id
LEFT JOIN car_models USING (model_id)
LEFT JOIN car_colors USING (color_id)
