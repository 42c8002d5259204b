SELECT * EXCLUDE (created_at), created_at, count(*) OVER same_window AS versions
FROM machine_metrics_5min
WINDOW same_window AS (PARTITION BY machine_id, window_start)
QUALIFY id = max(id) OVER same_window
