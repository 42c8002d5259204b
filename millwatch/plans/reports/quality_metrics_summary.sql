SELECT * REPLACE (
    coalesce(round(try_cast(avg_scrap_rate AS DECIMAL(38, 10)), 4)::DOUBLE, avg_scrap_rate) AS avg_scrap_rate,
    coalesce(round(try_cast(avg_quality_score AS DECIMAL(38, 10)), 3)::DOUBLE, avg_quality_score) AS avg_quality_score,
    array_to_string([coalesce(word, 'NULL') FOR word IN list_sort(scrap_categories)], ',') AS scrap_categories,
    array_to_string([coalesce(word, 'NULL') FOR word IN list_sort(scrap_reasons)], ',') AS scrap_reasons
)
FROM (
    SELECT machine_id, time_bucket(INTERVAL 1 HOUR, timestamp) AS hour,
           sum(scrap_units)::BIGINT AS total_scrap, sum(good_units)::BIGINT AS total_good,
           sum(total_produced_units)::BIGINT AS total_produced,
           avg(scrap_rate) AS avg_scrap_rate, avg(quality_score) AS avg_quality_score, count(*) AS scrap_incidents,
           list(DISTINCT scrap_category) AS scrap_categories, list(DISTINCT scrap_reason) AS scrap_reasons
    FROM production_scrap
    WHERE timestamp >= '2025-03-31 12:00:00+00'
    GROUP BY ALL
)
ORDER BY machine_id, hour DESC
