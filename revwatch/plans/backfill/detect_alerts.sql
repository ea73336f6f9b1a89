SELECT * FROM enrich_readings WHERE speed >= 120 AND rpm >= 6000 AND gear <> expected_gear
