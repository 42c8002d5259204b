SELECT machine_id, job_id, min(timestamp) AS first_at, max(timestamp) AS last_at, count(*) AS readings,
       target AS target_units, sum(good)::BIGINT AS good_units, sum(scrap)::BIGINT AS scrap_units,
       coalesce(100 * sum(good) / target, 0) AS progress_percent,
       min(timestamp) FILTER (so_far >= target) AS target_reached_at
FROM (
    SELECT *, sum(good + scrap) OVER (PARTITION BY machine_id, job_id ORDER BY number) AS so_far,
           arg_min(target_units, number) FILTER (target_units > 0) OVER (PARTITION BY machine_id, job_id) AS target
    FROM {{readings_in_order}}
    WHERE job_id IS NOT NULL
)
GROUP BY machine_id, job_id, target
