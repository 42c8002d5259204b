SELECT s.id, s.machine_id, s.timestamp, s.scrap_units, w.window_start, w.operator_name, w.shift,
       coalesce(s.timestamp < w.window_end, false) AS covered
FROM production_scrap s
ASOF LEFT JOIN {{current_windows}} w ON s.machine_id = w.machine_id AND s.timestamp >= w.window_start
