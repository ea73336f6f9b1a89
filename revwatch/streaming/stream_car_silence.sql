SELECT car_id, received_at AS last_heard,
       lead(received_at) OVER (PARTITION BY car_id ORDER BY received_at) AS heard_again
FROM (SELECT DISTINCT car_id, received_at FROM sensor_records WHERE car_id IS NOT NULL)
QUALIFY coalesce(heard_again, (SELECT max(received_at) FROM sensor_messages))
        > last_heard + INTERVAL 300 SECOND
