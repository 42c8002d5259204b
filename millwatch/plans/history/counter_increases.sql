SELECT machine_id, day, count(*) AS readings, count(*) FILTER (step < 0) AS resets,
       sum(if(step < 0, production_count, coalesce(step, 0)))::BIGINT AS counter_units,
       sum(good + scrap)::BIGINT AS reported_units, counter_units - reported_units AS unreported_units
FROM (
    SELECT *, production_count - lag(production_count) OVER (PARTITION BY machine_id ORDER BY number) AS step
    FROM {{readings_in_order}}
    WHERE production_count >= 0
)
GROUP BY machine_id, day
