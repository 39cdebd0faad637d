"""Default date parameters for jobs.

No job reads the system clock, so runs are reproducible. Scheduled runs pass their own dates.
"""

from datetime import date, datetime

# Reporting time. Determines the payout month and which events are too old to stage.
AS_OF = datetime(2023, 3, 10)

# The last payday to process, later on the morning of AS_OF.
LAST_PAYDAY = datetime(2023, 3, 10, 9)

# Timestamps of earlier runs, for jobs that demonstrate how state changes between runs.
FIRST_RUN = datetime(2022, 7, 1)
PREVIOUS_RUN = datetime(2022, 12, 15, 14)

# Models train on data before these dates and predict the period that follows.
TRAIN_CUTOFF = date(2023, 1, 1)
FORECAST_MONTH = date(2023, 2, 1)
