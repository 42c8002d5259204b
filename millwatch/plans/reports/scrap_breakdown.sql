SELECT scrap_category AS category, count(*) AS incidents, sum(scrap_units)::BIGINT AS total_scrap
FROM production_scrap
WHERE timestamp >= '2025-03-31 12:00:00+00'
GROUP BY ALL
