SELECT count(*) AS recent_rows, count(*) > 0 AS is_flowing
FROM {{current_windows}}
WHERE window_start >= '2025-04-01 11:50:00+00'
