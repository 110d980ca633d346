"""Default run parameters of the standard daily jobs; schedulers pass their own.

The stored history is reported as of the close of its last daily load, and
the next delivery day is the one loaded on top of it.
"""

# Report date: "today" for ages, recent-row windows and summaries.
REPORT_DATE = "2026-06-30"
# Delivery day applied by a daily history load.
LOAD_DAY = "2026-07-01"
# Instant of the point-in-time history view.
POINT_IN_TIME = "2026-05-15 12:00:00"
# First day of the daily backlog report and first Monday of the weekly one.
BACKLOG_START = "2026-01-01"
WEEKS_START = "2026-01-05"
# Batch id stamped on a manually run declared summary.
MANUAL_BATCH_ID = "manual-20260630"
# Time of day at which a delivery day's load is stamped.
LOAD_TIME_OF_DAY = "12:00:00"
# Instant to which a rollback of bad loads returns.
ROLLBACK_TO = "2026-06-15 00:00:00"
