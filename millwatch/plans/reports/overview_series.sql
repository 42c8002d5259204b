SELECT (row_number() OVER (ORDER BY timestamp, machine_id DESC))::INTEGER AS point,
       timestamp, temperature, coalesce(oee * 100, 0) AS oee_pct
FROM (SELECT * FROM {{recent_metrics}} ORDER BY timestamp DESC, machine_id LIMIT 10)
ORDER BY point
