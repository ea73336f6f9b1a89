-- The messages of all three topics with their payload fields. taken_at is event_time as a time.
WITH every_message AS (
    SELECT 'sensor_messages' AS topic, * FROM sensor_messages
    UNION ALL SELECT 'enriched_messages', * FROM enriched_messages
    UNION ALL SELECT 'alert_messages', * FROM alert_messages
), objects AS (
    SELECT *, CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{')
                   THEN payload::JSON END AS body
    FROM every_message
), members AS (
    SELECT *, (body -> ['car_id', 'speed', 'rpm', 'gear', 'expected_gear'])::VARCHAR[] AS raw,
           [if(regexp_full_match(x, '-?\d+'), try_cast(x AS INT), NULL) FOR x IN raw] AS ints,
           [coalesce(raw[i] <> 'null' AND ints[i] IS NULL, false) FOR i IN [1, 2, 3, 4, 5]] AS bad
    FROM objects
)
SELECT topic, message_id, received_at, body,
       body ->> 'event_id' AS event_id, body ->> 'event_time' AS event_time,
       ints[1] AS car_id, ints[2] AS speed, ints[3] AS rpm, ints[4] AS gear,
       body ->> 'driver_id' AS driver_id, body ->> 'brand_name' AS brand_name,
       body ->> 'model_name' AS model_name, body ->> 'color_name' AS color_name,
       ints[5] AS expected_gear,
       CASE WHEN regexp_full_match(event_time,
                     '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
                 AND event_time NOT LIKE '0000%'
            THEN try_cast(event_time AS TIMESTAMP) END AS taken_at,
       coalesce(abs(epoch_us(taken_at) - epoch_us(received_at)) <= 600000000, false) AS is_timely,
       coalesce(speed >= 120 AND rpm >= 6000 AND gear <> expected_gear, false) AS carries_alert,
       coalesce(regexp_full_match(payload, '\s*'), true) AS is_blank,
       body IS NOT NULL AS is_object,
       bad[1] OR bad[2] OR bad[3] OR bad[4] AS reading_mistyped,
       bad[5] AS expected_gear_mistyped
FROM members
