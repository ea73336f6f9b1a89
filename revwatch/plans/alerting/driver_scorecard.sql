WITH counts AS (
    SELECT driver_id, count(DISTINCT car_id) AS num_cars, count(*) AS num_readings,
           count(*) FILTER (fast) AS num_fast, count(*) FILTER (high_rpm) AS num_high_rpm,
           count(*) FILTER (wrong_gear) AS num_wrong_gear, count(*) FILTER (is_alert) AS num_alerts,
           num_alerts / num_readings AS alert_rate
    FROM judged_readings
    JOIN (SELECT DISTINCT car_id, driver_id FROM cars WHERE driver_id IS NOT NULL) USING (car_id)
    WHERE speed IS NOT NULL AND rpm IS NOT NULL AND gear IS NOT NULL
    GROUP BY driver_id
)
SELECT *, rank() OVER (ORDER BY alert_rate DESC) AS risk_rank FROM counts
