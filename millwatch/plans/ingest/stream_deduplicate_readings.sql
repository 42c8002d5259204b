SELECT DISTINCT * EXCLUDE (reading_id, ingested_at) FROM readings
