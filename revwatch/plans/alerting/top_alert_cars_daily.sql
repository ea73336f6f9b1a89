WITH worst AS (
    SELECT *, event_time::DATE AS event_date,
           count(*) OVER (PARTITION BY event_date, car_id) AS num_alerts
    FROM judged_readings WHERE is_alert AND car_id IS NOT NULL AND event_time IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY event_date, car_id ORDER BY speed DESC, rpm DESC, reading_id) = 1
)
SELECT event_date,
       row_number() OVER (PARTITION BY event_date ORDER BY num_alerts DESC, car_id)::INT AS place,
       car_id, num_alerts, reading_id AS worst_reading_id,
       speed AS worst_speed, rpm AS worst_rpm, gear AS worst_gear
FROM worst QUALIFY place <= 10
