"""Deployment defaults, which can be overridden through load and report arguments."""

from datetime import date, datetime

# Sites whose records are loaded. A site code is the first six characters of a location path.
SITES = tuple(str(code) for code in range(900000, 900024))

# Sites being onboarded to the target tables, and the name suffix of their control table rows.
NEW_SITES = tuple(str(code) for code in range(900024, 900028))
NEW_SITES_SUFFIX = "_NOVOS"

# Spark catalog database that holds the persistent views.
CATALOG_DATABASE = "maintenance"

# The task report refresh processes changes at or after this timestamp.
REFRESH_CUTOFF = datetime(2024, 6, 24)

# Reports describe the state at the start of this day.
AS_OF = date(2024, 7, 1)

# First day of the daily reports, which run up to the day before AS_OF.
CALENDAR_START = date(2021, 7, 1)
