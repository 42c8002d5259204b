-- The rows of "all_readings", once for each alert that they raise.
SELECT *, 'TEMPERATURE' AS alert_type, if(temperature > 75, 'CRITICAL', 'WARNING') AS alert_level,
       'Temperature is ' || replace(temperature::VARCHAR, 'inf', 'Infinity') AS alert_message
FROM all_readings WHERE temperature >= 60 AND NOT isnan(temperature)
UNION ALL
SELECT *, 'SPEED', if(speed >= 2000, 'CRITICAL', 'WARNING'), 'Speed is ' || replace(speed::VARCHAR, 'inf', 'Infinity')
FROM all_readings WHERE speed >= 1500 AND NOT isnan(speed)
UNION ALL
SELECT *, 'STATE', if(state = 'ERROR', 'CRITICAL', 'INFO'), 'State is ' || state
FROM all_readings WHERE state IN ('ERROR', 'MAINTENANCE')
UNION ALL
SELECT *, 'ALARM', 'WARNING', 'The alarm lamp is on' FROM all_readings WHERE alarm
UNION ALL
SELECT *, 'LOW_OEE', 'WARNING', 'OEE is down to ' || replace(oee::VARCHAR, 'inf', 'Infinity')
FROM all_readings WHERE oee < 0.7
