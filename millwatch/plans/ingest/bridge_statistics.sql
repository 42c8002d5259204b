SELECT time_bucket(INTERVAL 30 SECOND, bridge_timestamp) AS window_start,
       window_start + INTERVAL 30 SECOND AS window_end,
       count(*) AS received,
       count(*) - count(reject_reason) AS accepted,
       count(reject_reason) AS rejected,
       accepted / received AS success_rate,
       max(bridge_timestamp) AS last_message_at
FROM {{bridge_validate_messages}}
GROUP BY window_start
