WITH centred AS (
    SELECT reading_id, model_id, gear, speed - avg(speed) OVER g AS x, rpm - avg(rpm) OVER g AS y,
           var_pop(speed) OVER g + 1 AS xx, var_pop(rpm) OVER g + 1 AS yy,
           covar_pop(speed, rpm) OVER g AS xy
    FROM readings_with_model
    WHERE speed BETWEEN 0 AND 199 AND rpm BETWEEN 0 AND 7999 AND gear BETWEEN 1 AND 7
    WINDOW g AS (PARTITION BY model_id, gear)
)
SELECT reading_id, model_id, gear,
       x * x / xx + pow(y - xy / xx * x, 2) / (yy - xy * xy / xx) AS score,
       score > 13.8 AS anomalous
FROM centred
