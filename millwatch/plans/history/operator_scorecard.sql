SELECT *, if(scrap_rate IS NULL, NULL, rank() OVER (PARTITION BY shift ORDER BY scrap_rate NULLS LAST)) AS scrap_rank
FROM (
    SELECT shift, operator_name, count(*) AS readings, count(DISTINCT machine_id) AS machines,
           sum(good)::BIGINT AS good_units, sum(scrap)::BIGINT AS scrap_units,
           if(sum(good + scrap) > 0, sum(scrap) / sum(good + scrap), NULL) AS scrap_rate,
           avg(oee) AS avg_oee, count(*) FILTER (alarm) AS alarms
    FROM {{readings_in_order}}
    WHERE operator_name <> '' AND shift <> ''
    GROUP BY shift, operator_name
)
