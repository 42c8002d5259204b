WITH history AS (SELECT * FROM readings) SELECT * FROM {{quality_of_history}}
