SELECT * FROM production_scrap WHERE timestamp BETWEEN '2025-04-01 10:00:00+00' AND '2025-04-01 12:00:00+00'
