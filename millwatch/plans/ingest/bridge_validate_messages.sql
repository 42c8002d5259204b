WITH records AS {{routed_messages}}
SELECT topic AS mqtt_topic, received_at AS bridge_timestamp, 'bridge-01' AS bridge_id, machine_id, timestamp,
       CASE WHEN regexp_full_match(hex(value), '(20)*') THEN 'blank'
            WHEN body IS NULL THEN 'malformed'
            WHEN machine_id IS NULL THEN 'missing_id'
            WHEN timestamp IS NULL THEN 'bad_timestamp' END AS reject_reason
FROM {{typed_messages}}
