SELECT * FROM readings WHERE ingested_at <= timestamp + INTERVAL 120 SECOND
