WITH RECURSIVE minutes AS (
    SELECT *, count(*) OVER (PARTITION BY machine_id) AS size
    FROM (
        SELECT DISTINCT machine_id, time_bucket(INTERVAL 1 MINUTE, timestamp) AS minute
        FROM machine_alerts WHERE alert_level = 'CRITICAL'
    )
), linked AS MATERIALIZED (
    SELECT a.machine_id, b.machine_id AS partner
    FROM minutes a JOIN minutes b ON a.minute = b.minute AND a.machine_id <> b.machine_id
    GROUP BY a.machine_id, b.machine_id, a.size, b.size
    HAVING count(*) >= 2 AND 10 * count(*) >= a.size + b.size - count(*)
), reachable AS (
    SELECT machine_id, machine_id AS member FROM minutes
    UNION
    SELECT r.machine_id, l.partner FROM reachable r JOIN linked l ON l.machine_id = r.member
)
SELECT machine_id, (SELECT count(*) FROM minutes m WHERE m.machine_id = r.machine_id) AS critical_minutes,
       (SELECT count(*) FROM linked l WHERE l.machine_id = r.machine_id) AS links,
       min(member) AS group_id, count(*) AS group_size
FROM reachable r
GROUP BY machine_id
