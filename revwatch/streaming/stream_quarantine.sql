SELECT message_id,
       CASE WHEN is_blank THEN 'empty'
            WHEN NOT is_object THEN 'not_object'
            WHEN reading_mistyped THEN 'mistyped'
            WHEN nullif(event_id, '') IS NULL OR event_time IS NULL OR car_id IS NULL
                 OR speed IS NULL OR rpm IS NULL OR gear IS NULL THEN 'missing_field'
            WHEN taken_at IS NULL THEN 'bad_time'
            WHEN speed NOT BETWEEN 0 AND 199 OR rpm NOT BETWEEN 0 AND 7999
                 OR gear NOT BETWEEN 1 AND 7 THEN 'out_of_range'
            ELSE 'ok' END AS verdict
FROM sensor_records
