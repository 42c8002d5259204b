-- The rows of "windows" with the percentage of each state, "health" and its rounded "health_score".
SELECT * EXCLUDE (known, percents), percents[1] AS running_pct, percents[2] AS idle_pct,
       percents[3] AS maintenance_pct, percents[4] AS error_pct,
       coalesce(round(try_cast(health AS DECIMAL(38, 10)), 3)::DOUBLE, health) AS health_score
FROM (
    SELECT *, greatest(running_seconds::BIGINT + idle_seconds + maintenance_seconds + error_seconds, 1) AS known,
           [round((n / known * 100)::DECIMAL(38, 10), 2)::DOUBLE
            FOR n IN [running_seconds, idle_seconds, maintenance_seconds, error_seconds]] AS percents,
           avg_oee * (1 - coalesce(scrap_rate, 0)) * (1 - error_seconds / known) AS health
    FROM windows
)
