SELECT machine_id FROM machine_metrics_5min UNION VALUES ('All')
ORDER BY machine_id
