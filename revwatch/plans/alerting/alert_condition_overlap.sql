SELECT fast, high_rpm, wrong_gear, count(*) AS num_readings, count(DISTINCT car_id) AS num_cars,
       count(*) / (SELECT count(*) FROM readings) AS share
FROM judged_readings GROUP BY fast, high_rpm, wrong_gear
