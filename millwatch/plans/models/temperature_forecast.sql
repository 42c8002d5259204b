WITH windows AS (SELECT * FROM {{current_windows}} WHERE isfinite(avg_temperature)),
lines AS (
    SELECT a.machine_id, count(*) AS pairs, regr_intercept(b.avg_temperature, a.avg_temperature) AS intercept,
           regr_slope(b.avg_temperature, a.avg_temperature) AS slope
    FROM windows a JOIN windows b ON a.machine_id = b.machine_id AND b.window_start = a.window_start + INTERVAL 5 MINUTE
    GROUP BY a.machine_id
    HAVING count(*) >= 3 AND count(DISTINCT a.avg_temperature) > 1
)
SELECT lines.*, max(window_start) + INTERVAL 5 MINUTE AS forecast_start,
       intercept + slope * arg_max(avg_temperature, window_start) AS forecast_temperature
FROM lines JOIN windows USING (machine_id)
GROUP BY lines.machine_id, pairs, intercept, slope
