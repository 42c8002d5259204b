SELECT reading_id, machine_id, timestamp,
       (sum(good) OVER so_far)::BIGINT AS cumulative_good,
       (sum(scrap) OVER so_far)::BIGINT AS cumulative_scrap,
       cumulative_good + cumulative_scrap AS cumulative_units,
       round(if(cumulative_units > 0, cumulative_scrap / cumulative_units, 0)::DECIMAL(38, 10), 4)::DOUBLE
           AS lifetime_scrap_rate
FROM {{readings_in_order}}
WINDOW so_far AS (PARTITION BY machine_id ORDER BY number)
