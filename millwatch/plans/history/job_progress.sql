SELECT reading_id, machine_id, job_id,
       if(target_units > 0, (production_count::BIGINT % target_units + target_units) % target_units, NULL)::INTEGER
           AS derived_units,
       if(target_units > 0, derived_units / target_units, 0) AS derived_progress,
       derived_units = produced_units AS agrees
FROM readings
