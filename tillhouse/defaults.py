"""Default branches, dates and names for the built-in queries."""

from datetime import date, datetime, timezone

from tillhouse.model.period import Period

# The chain's first two branches, which are assigned branch keys 1 and 2.
INITIAL_BRANCHES = ("west", "east")
MAIN_BRANCH = "west"
CLOSING_BRANCH = "east"

# Last warehouse load time, reporting and restore period, and recovery drill date.
PREVIOUS_LOAD = datetime(2025, 12, 16, 10, tzinfo=timezone.utc)
YEAR_TO_DATE = Period(date(2025, 1, 1), date(2025, 11, 19))
RESTORE_DRILL_DAY = Period(date(2025, 6, 23), date(2025, 6, 23))

# A purge removes records last modified before the cutoff, as well as the clearance category.
RETENTION_CUTOFF = datetime(2024, 7, 1, tzinfo=timezone.utc)
CLEARANCE_CATEGORY = "Уценка"

# Training cutoffs for the models. Later data is held out for evaluation.
FORECAST_FROM = date(2025, 11, 3)
HELD_OUT_QUARTER = Period(date(2025, 10, 1), date(2025, 12, 31))
LINK_CUTOFF = datetime(2025, 7, 1, tzinfo=timezone.utc)
