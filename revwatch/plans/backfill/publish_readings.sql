SELECT '{' || concat_ws(',',
    '"event_id":' || to_json(event_id), '"event_time":' || to_json(event_time::VARCHAR),
    '"car_id":' || car_id, '"speed":' || speed, '"rpm":' || rpm, '"gear":' || gear
) || '}' AS payload
FROM readings
