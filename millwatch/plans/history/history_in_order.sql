-- The readings in "history", numbered per machine, with what follows each and how long it holds.
SELECT *, row_number() OVER in_order AS number,
       state IS NOT DISTINCT FROM 'ERROR' AND lag(state) OVER in_order IS DISTINCT FROM 'ERROR' AS entered_error,
       lead(state) OVER in_order AS next_state,
       lead(timestamp) OVER in_order AS next_at,
       least(coalesce(next_at, timestamp), timestamp + INTERVAL 300 SECOND) AS held_until,
       epoch_us(held_until) - epoch_us(timestamp) AS held_micros,
       coalesce(good_units, 0)::BIGINT AS good,
       coalesce(scrap_units, 0)::BIGINT AS scrap,
       (timestamp AT TIME ZONE 'UTC')::DATE AS day
FROM history
WINDOW in_order AS (PARTITION BY machine_id ORDER BY timestamp, reading_id)
