"""Default time parameters for jobs. They are fixed so that runs with default arguments are reproducible."""

from datetime import datetime, timedelta, timezone

DASHBOARD_PERIOD = timedelta(hours=2)
HOLDOUT_PERIOD = timedelta(days=1)

AS_OF = datetime(2025, 4, 1, 12, tzinfo=timezone.utc)
START, END = AS_OF - DASHBOARD_PERIOD, AS_OF
CUTOFF = AS_OF - HOLDOUT_PERIOD
