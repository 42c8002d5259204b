SELECT machine_id, (row_number() OVER by_cost)::INTEGER AS place, scrap_reason, incidents, scrap_units,
       scrap_units / nullif(sum(scrap_units) OVER machine, 0) AS share,
       sum(scrap_units) OVER by_cost / nullif(sum(scrap_units) OVER machine, 0) AS cumulative_share
FROM (
    SELECT machine_id, scrap_reason, count(*) AS incidents, sum(scrap_units)::BIGINT AS scrap_units
    FROM production_scrap
    GROUP BY ALL
)
WINDOW machine AS (PARTITION BY machine_id),
       by_cost AS (PARTITION BY machine_id ORDER BY scrap_units DESC, scrap_reason NULLS LAST)
