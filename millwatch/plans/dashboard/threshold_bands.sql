SELECT machine_id, window_start,
       ['green', 'yellow', 'red'][1 + (temperature >= 60)::INTEGER + (temperature >= 80)::INTEGER] AS temperature_band,
       ['green', 'yellow', 'red'][1 + (speed >= 1500)::INTEGER + (speed >= 2000)::INTEGER] AS speed_band,
       ['green', 'yellow', 'red'][1 + (scrap >= 0.05)::INTEGER + (scrap >= 0.1)::INTEGER] AS scrap_band,
       ['red', 'yellow', 'green'][1 + (oee >= 0.7)::INTEGER + (oee >= 0.85)::INTEGER] AS oee_band,
       ['red', 'yellow', 'green'][1 + (progress >= 0.5)::INTEGER + (progress >= 0.8)::INTEGER] AS progress_band
FROM (
    SELECT machine_id, window_start, nullif(avg_temperature, 'NaN') AS temperature, nullif(avg_speed, 'NaN') AS speed,
           nullif(scrap_rate, 'NaN') AS scrap, nullif(avg_oee, 'NaN') AS oee, nullif(job_progress, 'NaN') AS progress
    FROM {{current_windows}}
)
