WITH windows AS {{current_windows}}
SELECT day, (row_number() OVER (PARTITION BY day ORDER BY avg(health), machine_id))::INTEGER AS place,
       machine_id, count(*) AS windows, avg(health) AS avg_health, min(health) AS min_health
FROM (SELECT *, (window_start AT TIME ZONE 'UTC')::DATE AS day FROM {{health_of_windows}})
WHERE NOT isnan(health)
GROUP BY day, machine_id
QUALIFY place <= 10
