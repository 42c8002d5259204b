SELECT * FROM broker_messages WHERE regexp_full_match(topic, 'factory/machines/[^/]*/telemetry')
