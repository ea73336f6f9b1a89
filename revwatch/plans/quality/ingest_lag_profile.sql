WITH hours AS (
    SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS n,
           count(*) FILTER (received_at < event_time) AS num_ahead,
           list_sort(list(epoch_us(received_at) - epoch_us(event_time))) AS lags
    FROM readings WHERE event_time IS NOT NULL GROUP BY ALL
)
SELECT hour_start, n AS num_readings, num_ahead,
       lags[(50 * n + 99) // 100] AS lag_p50, lags[(95 * n + 99) // 100] AS lag_p95,
       lags[(99 * n + 99) // 100] AS lag_p99, lags[n] AS lag_max
FROM hours
