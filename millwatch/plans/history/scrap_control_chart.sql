WITH hours AS (
    SELECT machine_id, time_bucket(INTERVAL 1 HOUR, timestamp) AS hour,
           sum(good + scrap)::BIGINT AS units, sum(scrap)::BIGINT AS scrap_units
    FROM {{readings_in_order}}
    WHERE good >= 0 AND scrap >= 0 AND good + scrap > 0
    GROUP BY ALL
), rated AS (
    SELECT *, scrap_units / units AS scrap_rate,
           sum(scrap_units) OVER (PARTITION BY machine_id) / sum(units) OVER (PARTITION BY machine_id) AS usual_rate
    FROM hours
)
SELECT *, greatest(usual_rate - 3 * sqrt(usual_rate * (1 - usual_rate) / units), 0) AS lower_limit,
       least(usual_rate + 3 * sqrt(usual_rate * (1 - usual_rate) / units), 1) AS upper_limit,
       scrap_rate NOT BETWEEN lower_limit AND upper_limit AS out_of_control
FROM rated
