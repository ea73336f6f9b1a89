SELECT * EXCLUDE (received_at), event_time + to_microseconds(offset_us) AS repaired_time
FROM clock_verdicts
