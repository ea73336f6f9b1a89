WITH RECURSIVE numbered AS (
    SELECT message_id, car_id, received_at,
           row_number() OVER (PARTITION BY car_id ORDER BY received_at, message_id) AS place,
           1 + count(*) OVER (
               PARTITION BY car_id ORDER BY epoch_us(received_at)
               RANGE BETWEEN UNBOUNDED PRECEDING AND 59999999 FOLLOWING) AS next_place
    FROM alert_records WHERE car_id IS NOT NULL
), notified AS (
    SELECT *, 0::BIGINT AS held_back FROM numbered WHERE place = 1
    UNION ALL
    SELECT later.*, later.place - earlier.place - 1
    FROM notified earlier
    JOIN numbered later ON later.car_id = earlier.car_id AND later.place = earlier.next_place
)
SELECT message_id, car_id, received_at AS notified_at, held_back FROM notified
