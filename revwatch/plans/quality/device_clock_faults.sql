SELECT car_id, verdict AS fault, offset_us, count(*) AS num_readings,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM clock_verdicts WHERE source = 'readings' AND verdict IN ('ahead', 'reset', 'slow')
GROUP BY ALL
