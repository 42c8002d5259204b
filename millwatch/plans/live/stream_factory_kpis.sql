WITH all_readings AS (SELECT *, 'factory_overall' AS scope FROM {{parse_telemetry}})
SELECT * FROM {{kpis_of_readings}}
