SELECT reading_id, machine_id, timestamp,
       if(NOT isnan(temperature), 1 - least(greatest((temperature - 50) / 100, 0), 0.3), NULL) AS temperature_factor,
       if(NOT isnan(speed), 1 - least(abs(speed - 1000) / 1000, 0.2), NULL) AS speed_factor,
       (1 - temperature_factor * speed_factor) * 0.2 AS expected_scrap_rate
FROM readings
WHERE state = 'RUNNING' AND alarm IS NOT TRUE
