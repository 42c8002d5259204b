SELECT *,
       (SELECT coalesce(to_json(list(line ORDER BY category NULLS LAST))::VARCHAR, '[]')
        FROM {{scrap_breakdown}} line) AS scrap_breakdown,
       TIMESTAMPTZ '2025-04-01 12:00:00+00' AS timestamp
FROM {{fleet_summary}}
