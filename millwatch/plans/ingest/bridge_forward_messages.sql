SELECT topic, received_at, octet_length(value) AS payload_bytes, sha256(value) AS payload_sha256
FROM {{routed_messages}}
