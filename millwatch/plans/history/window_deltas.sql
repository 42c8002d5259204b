SELECT machine_id, time_bucket(INTERVAL 5 MINUTE, timestamp) AS window_start,
       window_start + INTERVAL 5 MINUTE AS window_end,
       sum(good)::BIGINT AS good_delta, sum(scrap)::BIGINT AS scrap_delta,
       good_delta + scrap_delta AS production_delta,
       if(production_delta > 0, scrap_delta / production_delta, 0) AS true_scrap_rate,
       count(*) FILTER (state = 'ERROR') AS error_readings, count(*) FILTER (entered_error) AS error_entries
FROM {{readings_in_order}}
GROUP BY machine_id, window_start
