"""Time boundaries of the shop's stored extract, used as defaults by the jobs that read it.

Live jobs take "now" from the system clock instead; every job accepts other timestamps as arguments.
"""

from datetime import UTC, datetime

# Start of the change log. The lake tables hold the data ingested up to this time.
LOG_START = datetime(2025, 2, 22, tzinfo=UTC)

# End of the change log, and the snapshot time of the source tables.
LOG_END = datetime(2025, 3, 1, tzinfo=UTC)
