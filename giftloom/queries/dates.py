"""Default dates for the queries."""

from datetime import date, datetime

AS_OF = datetime(2020, 11, 1, 10)
PREVIOUS_RUN = datetime(2020, 10, 31, 10)
FIRST_INCREMENT = date(2020, 10, 28)
REPLAY_START = date(2020, 10, 19)
LAST_DAY = AS_OF.date()
BACKTEST_CUTOFF = date(2020, 10, 18)
FIRST_RETRAINING = date(2020, 9, 6)
EXPERIMENT_START = datetime(2020, 10, 1)
