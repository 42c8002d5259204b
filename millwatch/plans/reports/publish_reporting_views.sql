SELECT 'current_machine_status' AS view_name, count(*) AS row_count FROM {{current_machine_status}}
UNION ALL SELECT 'recent_alerts_summary', count(*) FROM {{recent_alerts_summary}}
UNION ALL SELECT 'factory_performance_trends', count(*) FROM {{factory_performance_trends}}
UNION ALL SELECT 'quality_metrics_summary', count(*) FROM {{quality_metrics_summary}}
UNION ALL SELECT 'real_time_scrap_tracking', count(*) FROM {{real_time_scrap_tracking}}
UNION ALL SELECT 'machine_state_analysis', count(*) FROM {{machine_state_analysis}}
