SELECT s.machine_id, serviced_at,
       count(*) FILTER (timestamp < serviced_at) AS readings_before,
       count(*) FILTER (timestamp >= serviced_at) AS readings_after,
       count(*) FILTER (timestamp < serviced_at AND state = 'ERROR') AS errors_before,
       count(*) FILTER (timestamp >= serviced_at AND state = 'ERROR') AS errors_after,
       avg(temperature) FILTER (timestamp < serviced_at) AS temperature_before,
       avg(temperature) FILTER (timestamp >= serviced_at) AS temperature_after,
       avg(oee) FILTER (timestamp < serviced_at) AS oee_before,
       avg(oee) FILTER (timestamp >= serviced_at) AS oee_after
FROM (SELECT DISTINCT machine_id, last_maintenance AS serviced_at FROM readings WHERE last_maintenance IS NOT NULL) s
LEFT JOIN readings r ON r.machine_id = s.machine_id
    AND timestamp >= serviced_at - INTERVAL 15 MINUTE AND timestamp < serviced_at + INTERVAL 15 MINUTE
GROUP BY s.machine_id, serviced_at
