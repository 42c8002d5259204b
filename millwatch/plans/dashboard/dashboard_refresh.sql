SELECT 'temperature_series' AS panel, count(*) AS row_count, min(time) AS first_time, max(time) AS last_time
FROM {{temperature_series}}
UNION ALL SELECT 'speed_series', count(*), min(time), max(time) FROM {{speed_series}}
UNION ALL SELECT 'oee_series', count(*), min(time), max(time) FROM {{oee_series}}
UNION ALL SELECT 'alarm_series', count(*), min(time), max(time) FROM {{alarm_series}}
UNION ALL SELECT 'machine_status_overview', count(*), min(last_update), max(last_update)
FROM {{machine_status_overview}}
UNION ALL SELECT 'live_production_status', count(*), min(last_update), max(last_update)
FROM {{live_production_status}}
UNION ALL SELECT 'scrap_rate_trend', count(*), min(time), max(time) FROM {{scrap_rate_trend}}
UNION ALL SELECT 'good_vs_scrap', count(*), min(time), max(time) FROM {{good_vs_scrap}}
UNION ALL SELECT 'machine_selector', count(*), NULL, NULL FROM {{machine_selector}}
