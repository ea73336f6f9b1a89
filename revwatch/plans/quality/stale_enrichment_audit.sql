WITH compared AS (
    SELECT message_id,
           unnest(['driver_id', 'brand_name', 'model_name', 'color_name', 'expected_gear'])
               AS field_name,
           unnest([m.driver_id, m.brand_name, m.model_name, m.color_name, m.expected_gear::VARCHAR])
               AS carried_value,
           unnest([c.driver_id, c.brand_name, c.model_name, c.color_name,
                   round(speed / 30)::INT::VARCHAR]) AS new_value
    FROM enriched_records m LEFT JOIN car_details c USING (car_id)
)
SELECT message_id, field_name, carried_value FROM compared
GROUP BY ALL HAVING bool_and(carried_value IS DISTINCT FROM new_value)
