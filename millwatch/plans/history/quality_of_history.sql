-- The smoothed quality score after each reading in "history", one update at a time.
WITH RECURSIVE marked AS MATERIALIZED (
    SELECT reading_id, machine_id, timestamp, entered_error,
           state = 'RUNNING' AND alarm IS NOT TRUE AND isfinite(temperature) AND isfinite(speed)
               AND good + scrap > 0 AS productive,
           0.2 * (1 - (1 - least(greatest((temperature - 50) / 100, 0), 0.3))
                    * (1 - least(abs(speed - 1000) / 1000, 0.2))) AS loss,
           count(*) FILTER (productive OR entered_error) OVER (PARTITION BY machine_id ORDER BY number) AS updates
    FROM {{history_in_order}}
), scores AS (
    SELECT DISTINCT machine_id, 0::BIGINT AS updates, 1::DOUBLE AS quality FROM marked
    UNION ALL
    SELECT m.machine_id, m.updates, if(m.entered_error, 0.95 * s.quality, 0.8 * s.quality + 0.2 * (1 - m.loss))
    FROM scores s JOIN marked m ON m.machine_id = s.machine_id AND m.updates = s.updates + 1
    WHERE m.productive OR m.entered_error
)
SELECT reading_id, machine_id, timestamp, quality FROM marked JOIN scores USING (machine_id, updates)
