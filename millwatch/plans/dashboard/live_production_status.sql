WITH newest AS (
    SELECT machine_id, target_units, produced_units, window_start FROM {{windows_in_range}}
    QUALIFY window_start = max(window_start) OVER (PARTITION BY machine_id)
)
SELECT machine_id, target_units, produced_units,
       coalesce(sum(scrap_units), 0)::BIGINT AS scrap_units, coalesce(sum(good_units), 0)::BIGINT AS good_units,
       round(if(target_units > 0, 100 * coalesce(sum(good_units), 0) / target_units, 0)::DECIMAL(38, 10), 1)::DOUBLE
           AS progress_percent,
       window_start AS last_update
FROM newest LEFT JOIN {{scrap_in_range}} USING (machine_id)
GROUP BY machine_id, target_units, produced_units, window_start
ORDER BY machine_id
