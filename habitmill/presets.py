"""Preset dates for the predefined queries.

Each package's ``queries`` module runs its jobs on a folder of logs with these dates. Everything
else in the library takes its dates as arguments.
"""

from datetime import date

from habitmill.functions.dates import DateRange

RUN_DATE = date(2024, 1, 29)

# The date range fully covered by the activity logs.
LOGGED_DAYS = DateRange(date(2022, 11, 1), date(2024, 3, 31))
