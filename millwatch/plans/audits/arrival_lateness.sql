SELECT machine_id, count(*) AS readings, count(*) FILTER (delay > 120) AS late_readings,
       count(*) FILTER (timestamp < newest) AS out_of_order,
       min(delay) AS min_delay_seconds, median(delay) AS median_delay_seconds, max(delay) AS max_delay_seconds
FROM (
    SELECT *, (epoch_us(ingested_at) - epoch_us(timestamp)) / 1e6 AS delay,
           max(timestamp) OVER (PARTITION BY machine_id ORDER BY ingested_at, reading_id) AS newest
    FROM readings
)
GROUP BY machine_id
