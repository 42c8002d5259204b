WITH all_readings AS (SELECT *, 'factory_overall' AS scope FROM readings)
SELECT * FROM {{kpis_of_readings}}
