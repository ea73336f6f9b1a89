WITH dated AS (
    SELECT *,
           (SELECT max(loaded_at) FROM numbered_loads WHERE loaded_at <= drive_start) AS loaded_at
    FROM drive_summary
)
SELECT driver_id, count(*) AS num_drives, sum(num_alerts)::BIGINT AS num_alerts,
       sum(distance) AS distance, sum(num_alerts) / nullif(sum(distance), 0) AS alerts_per_distance
FROM dated LEFT JOIN listed_cars USING (car_id, loaded_at)
GROUP BY driver_id
