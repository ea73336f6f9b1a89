SELECT '{' || concat_ws(',',
    '"event_id":' || to_json(event_id), '"event_time":' || to_json(event_time::VARCHAR),
    '"car_id":' || car_id, '"speed":' || speed, '"rpm":' || rpm, '"gear":' || gear,
    '"driver_id":' || to_json(driver_id), '"brand_name":' || to_json(brand_name),
    '"model_name":' || to_json(model_name), '"color_name":' || to_json(color_name),
    '"expected_gear":' || expected_gear
) || '}' AS payload
FROM enrich_readings
