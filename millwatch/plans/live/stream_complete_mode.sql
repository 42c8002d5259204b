SELECT * FROM {{backfill_machine_metrics}}
