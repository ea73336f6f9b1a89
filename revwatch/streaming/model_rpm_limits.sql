SELECT model_id, list_sort(list(rpm))[(90 * count(*) + 99) // 100] AS rpm_limit
FROM readings_with_model WHERE rpm BETWEEN 0 AND 7999 AND model_id IS NOT NULL GROUP BY model_id
