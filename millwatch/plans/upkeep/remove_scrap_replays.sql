SELECT min(id) AS id, * EXCLUDE (id, created_at), first(created_at ORDER BY id) AS created_at, count(*) AS copies
FROM production_scrap
GROUP BY ALL
