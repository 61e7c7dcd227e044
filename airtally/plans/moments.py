"""Default job timestamps, chosen for the July 2025 sensor dataset. Jobs accept overrides as keyword arguments."""

from datetime import UTC, date, datetime

# The end of the reading archive, used as the dashboard's reference time.
NOW = datetime(2025, 7, 9, 23, 0, 10, tzinfo=UTC)

# Arrival-time cutoffs that split a topic or archive replay into batches.
TOPIC_CUTOFFS = (
    datetime(2025, 7, 9, 23, 30, tzinfo=UTC),
    datetime(2025, 7, 10, 0, 0, tzinfo=UTC),
    datetime(2025, 7, 10, 0, 30, tzinfo=UTC),
)
RESTART_CUTOFFS = (datetime(2025, 7, 10, 0, 0, tzinfo=UTC),)
ARCHIVE_CUTOFFS = (
    datetime(2025, 7, 5, 0, 0, tzinfo=UTC),
    datetime(2025, 7, 9, 22, 30, tzinfo=UTC),
)

# Models are trained on data before these cutoffs and evaluated on the rest.
READINGS_HOLDOUT = datetime(2025, 7, 8, 0, 0, tzinfo=UTC)
INSPECTIONS_HOLDOUT = date(2025, 7, 7)
