"""Default settings for the forecasting jobs. Each can be overridden through job arguments."""

from signalcast.period import Period

PERIOD = Period("2018-10-01 00:00", "2019-03-31 23:00")

# An hour is labeled steady if its move is within this fraction of the pair's range of moves.
MOVE_THRESHOLD = 0.01

# Hours of lagged history per signal used as model features.
LAG_HOURS = 24

# Fraction at the end of the period that is held out from training.
TEST_FRACTION = 0.15

# The region whose search interest feeds the movement model.
MODEL_GEO = "US"

# Lookback window for each run of the hourly news collection.
LOOKBACK_HOURS = 6
