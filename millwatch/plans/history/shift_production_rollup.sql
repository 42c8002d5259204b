SELECT ['shift', 'location', 'day', 'total'][1 + bit_count(grouping(day, location, shift))] AS level,
       day, location, shift, count(*) AS readings, count(DISTINCT machine_id) AS machines,
       coalesce(sum(good), 0)::BIGINT AS good_units, coalesce(sum(scrap), 0)::BIGINT AS scrap_units,
       if(sum(good + scrap) > 0, sum(scrap) / sum(good + scrap), 0) AS scrap_rate, count(*) FILTER (alarm) AS alarms
FROM {{readings_in_order}}
GROUP BY ROLLUP (day, location, shift)
