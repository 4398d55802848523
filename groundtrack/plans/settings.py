"""Run parameters of the standard jobs.

Each job takes these as keyword arguments; the defaults describe the tracking
week the jobs are set up for, so a scheduled run only overrides what changes
(usually ``as_of``).
"""

import datetime as dt

UTC = dt.timezone.utc

# Instant the maintenance run, retention and the position-log trim measure
# their 24-hour window from.
MAINTENANCE_AS_OF = dt.datetime(2026, 6, 17, 0, 0, 0, tzinfo=UTC)

# Load time stamped on an incoming catalog extract.
INGEST_AS_OF = dt.datetime(2026, 6, 17, 2, 0, 0, tzinfo=UTC)

# Ground-track grid: one day at one-minute steps.
EPHEMERIS_START = dt.datetime(2026, 6, 16, 0, 0, 0, tzinfo=UTC)
EPHEMERIS_STEP = dt.timedelta(seconds=60)
EPHEMERIS_STEPS = 1440

# Propagation check grid: one day at ten-minute steps.
PROPAGATE_START = dt.datetime(2026, 6, 16, 0, 0, 0, tzinfo=UTC)
PROPAGATE_STEP = dt.timedelta(minutes=10)
PROPAGATE_STEPS = 144

# Instant at which element sets are checked for usability.
REJECTS_AT = dt.datetime(2026, 6, 16, 0, 0, 0, tzinfo=UTC)

# Columns a scan asks for.
CATALOG_SCAN_COLUMNS = ["norad_cat_id", "object_name", "object_type", "fetched_at"]
POSITION_SCAN_COLUMNS = ["name", "latitude", "timestamp"]
