WITH marked AS (
    SELECT *, timestamp > lag(timestamp) OVER (PARTITION BY machine_id, alert_type ORDER BY timestamp, id)
              + INTERVAL 300 SECOND AS after_pause
    FROM machine_alerts
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY machine_id, alert_type ORDER BY timestamp, id) AS episode
    FROM marked
)
SELECT machine_id, alert_type, min(timestamp) AS started_at, max(timestamp) AS ended_at, count(*) AS alerts,
       count(*) FILTER (alert_level = 'CRITICAL') AS critical_alerts,
       coalesce(min(alert_level) FILTER (alert_level IN ('CRITICAL', 'WARNING')), 'OTHER') AS worst_level
FROM numbered
GROUP BY machine_id, alert_type, episode
