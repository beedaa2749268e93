"""Default dates and model settings for jobs. No job depends on the system clock."""

import datetime as dt

from leadoff.models.boosting import Boosting

HISTORY_START = dt.date(2023, 1, 1)
HISTORY_END = dt.date(2025, 5, 31)
SLATE_DATE = dt.date(2025, 6, 1)

# Ingestion timestamps that split the pitch feed into delivery batches.
DELIVERY_CUTOFFS = (
    dt.datetime(2024, 7, 1, tzinfo=dt.UTC),
    dt.datetime(2025, 5, 1, tzinfo=dt.UTC),
)

# Ordered from simplest to most complex; ties are broken in this order.
MODEL_NAMES = ("logistic", "forest", "boosted")

# Configurations that select the number of boosting rounds by validation loss.
TUNED_BOOSTING = Boosting(rounds=500, rate=0.05)
EARLY_STOPPING = Boosting(rounds=500, rate=0.03)
# Configurations with a fixed number of boosting rounds.
LONG_BOOSTING = Boosting(rounds=300)
MEDIUM_BOOSTING = Boosting(rounds=60)
SHORT_BOOSTING = Boosting(rounds=20)
