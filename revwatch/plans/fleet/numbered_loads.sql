SELECT DISTINCT load_no, loaded_at FROM listed_cars
