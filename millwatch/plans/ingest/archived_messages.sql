-- What becomes of each forwarded message. Which log position it takes is free.
WITH records AS {{routed_messages}}
SELECT received_at AS logged_at,
       if(is_reading, 'landed', 'quarantined') AS destination,
       if(is_reading, machine_id, NULL) AS machine_id,
       if(is_reading, timestamp, NULL) AS timestamp,
       if(is_reading, state, NULL) AS state,
       if(is_reading, scrap_units, NULL) AS scrap_units
FROM (SELECT *, machine_id IS NOT NULL AND timestamp IS NOT NULL AS is_reading FROM {{typed_messages}})
