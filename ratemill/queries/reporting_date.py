"""Default run time and reporting date for the named queries."""

from datetime import UTC, datetime

RUN_TIME = datetime(2025, 7, 11, 2, tzinfo=UTC)
TODAY = RUN_TIME.date()
# For queries that run a job twice, the first run processes the input from before this cutoff.
EARLIER_RUN_TIME = datetime(2025, 7, 1, tzinfo=UTC)
