"""Default dates for the jobs."""

from datetime import date

# First and last day of the reporting calendar. A later run date extends it to the end of that year.
CALENDAR_START = date(2021, 1, 1)
CALENDAR_END = date(2024, 12, 31)

# The as-of date for ages and reporting windows. Jobs take it as an argument instead of reading
# the system clock, so that reruns are deterministic.
RUN_DATE = CALENDAR_END
