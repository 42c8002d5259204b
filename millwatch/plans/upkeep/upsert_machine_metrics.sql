WITH stored AS {{current_windows}}, fresh AS {{stream_machine_metrics}}
SELECT machine_id, window_start, window_end, avg_temperature, avg_speed, avg_oee,
       alarm_count, error_seconds, total_readings, operator_name, scrap_rate, action
FROM (
    SELECT *, 'updated' AS action FROM fresh SEMI JOIN stored USING (machine_id, window_start)
    UNION ALL BY NAME
    SELECT *, 'inserted' AS action FROM fresh ANTI JOIN stored USING (machine_id, window_start)
    UNION ALL BY NAME
    SELECT *, 'kept' AS action FROM stored ANTI JOIN fresh USING (machine_id, window_start)
)
