WITH all_readings AS (SELECT *, location AS scope FROM readings)
SELECT * FROM {{kpis_of_readings}}
