SELECT reading_id, machine_id, timestamp, temperature,
       avg(temperature) OVER baseline AS baseline_mean, stddev_samp(temperature) OVER baseline AS baseline_stddev,
       (temperature - baseline_mean) / baseline_stddev AS z_score
FROM readings
WHERE isfinite(temperature)
WINDOW baseline AS (PARTITION BY machine_id ORDER BY timestamp, reading_id ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER baseline >= 20 AND baseline_stddev >= 0.01 AND abs(z_score) > 3
