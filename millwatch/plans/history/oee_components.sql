SELECT machine_id, day,
       count(*) FILTER (state = 'RUNNING')
           / greatest(count(*) FILTER (state IN ('RUNNING', 'IDLE', 'MAINTENANCE', 'ERROR')), 1) AS availability,
       avg(speed) FILTER (state = 'RUNNING') / 1000 AS performance,
       if(sum(good + scrap) > 0, sum(good) / sum(good + scrap), NULL) AS quality,
       availability * performance * quality AS computed_oee,
       avg(oee) AS reported_oee
FROM {{readings_in_order}}
GROUP BY machine_id, day
