SELECT *, speed >= 120 AS fast, rpm >= 6000 AS high_rpm, gear <> round(speed / 30) AS wrong_gear,
       coalesce(fast AND high_rpm AND wrong_gear, false) AS is_alert
FROM readings
