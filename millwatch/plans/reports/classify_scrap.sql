SELECT id, machine_id, scrap_reason,
       CASE WHEN scrap_reason IN ('TEMPERATURE_HIGH', 'SPEED_DEVIATION', 'MACHINE_VIBRATION') THEN 'MACHINE_ERROR'
            WHEN scrap_reason = 'MATERIAL_DEFECT' THEN 'MATERIAL'
            WHEN scrap_reason = 'OPERATOR_ERROR' THEN 'OPERATOR'
            WHEN scrap_reason = 'QUALITY_CHECK' THEN 'QUALITY'
            WHEN scrap_reason <> '' THEN 'UNKNOWN' END AS category,
       scrap_category AS stored_category,
       category IS NOT DISTINCT FROM scrap_category AS agrees
FROM production_scrap
