WITH arrivals AS (
    SELECT event_id, event_time, car_id, speed, rpm, gear, received_at,
           true AS is_stored, reading_id AS id
    FROM readings
    UNION ALL
    SELECT event_id, taken_at, car_id, speed, rpm, gear, received_at, false, message_id
    FROM sensor_records
)
SELECT event_id, event_time, car_id, speed, rpm, gear, received_at,
       CASE WHEN is_stored THEN 'kept'
            WHEN bool_or(is_stored) OVER (PARTITION BY event_id) THEN 'updated'
            ELSE 'inserted' END AS outcome
FROM arrivals WHERE event_id <> ''
QUALIFY row_number() OVER (
    PARTITION BY event_id ORDER BY received_at DESC, is_stored DESC, id DESC) = 1
