SELECT * FROM machine_metrics_5min QUALIFY id = max(id) OVER (PARTITION BY machine_id, window_start)
