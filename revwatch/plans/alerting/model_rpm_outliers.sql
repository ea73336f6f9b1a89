WITH used AS (
    SELECT * FROM readings_with_model WHERE rpm BETWEEN 0 AND 7999
), limits AS (
    SELECT model_id, list_sort(list(rpm))[(99 * count(*) + 99) // 100] AS rpm_limit
    FROM used GROUP BY model_id
)
SELECT reading_id, car_id, u.model_id, rpm, rpm_limit
FROM used u JOIN limits l ON l.model_id IS NOT DISTINCT FROM u.model_id AND rpm > rpm_limit
