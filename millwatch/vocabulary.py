"""Domain constants shared by machines, tables and dashboards."""

from datetime import timedelta

# Machine states. Matching is exact and case-sensitive: "running" is not a known state.
RUNNING, IDLE, MAINTENANCE, ERROR = STATES = ("RUNNING", "IDLE", "MAINTENANCE", "ERROR")

SHIFTS = ("Morning", "Afternoon", "Night")

# Alert levels in ascending order of severity.
INFO, WARNING, CRITICAL = ALERT_LEVELS = ("INFO", "WARNING", "CRITICAL")

# Maps each machine-reported scrap reason to its root-cause category.
SCRAP_CATEGORIES = {
    "TEMPERATURE_HIGH": "MACHINE_ERROR",
    "SPEED_DEVIATION": "MACHINE_ERROR",
    "MACHINE_VIBRATION": "MACHINE_ERROR",
    "MATERIAL_DEFECT": "MATERIAL",
    "OPERATOR_ERROR": "OPERATOR",
    "QUALITY_CHECK": "QUALITY",
}
UNKNOWN_CATEGORY = "UNKNOWN"

# Machine operating parameters: speed in rpm, temperature in degrees Celsius.
OPTIMAL_SPEED = 1000.0
CRITICAL_TEMPERATURE = 75.0

# Broker topic filter for telemetry; the "+" wildcard matches the machine ID.
TELEMETRY_TOPICS = "factory/machines/+/telemetry"

# Metrics window duration, and the maximum delay after event time before a reading counts as late.
METRICS_WINDOW = timedelta(minutes=5)
ALLOWED_LATENESS = timedelta(minutes=2)

# The scope of KPIs that cover all machines.
FACTORY_SCOPE = "factory_overall"
