"""Default reporting calendar of the jobs.

The training week is the seven days before the evaluation cut; the test week
is the seven days after it. Hourly facts are stamped with the end of their
hour, so windows over them are closed on the right: (start, end].
"""

import datetime as dt

TRAIN_START = dt.datetime(2024, 3, 6)
TRAIN_END = dt.datetime(2024, 3, 13)
TEST_START = TRAIN_END
TEST_END = dt.datetime(2024, 3, 20)
TRAIN_DAY_START = dt.datetime(2024, 3, 12)

# The run time of the list jobs; their history is the 168 hours before it.
LIST_RUN_AT = TEST_END
HISTORY_HOURS = 168

# Raw-wager look-back window, closed on the left: [as_of - days, as_of).
WAGER_WINDOW_AS_OF = dt.datetime(2024, 3, 13)
WAGER_WINDOW_DAYS = 7

SHARD_WINDOW = (dt.datetime(2024, 2, 28), dt.datetime(2024, 3, 3))
LOAD_WINDOW = (dt.datetime(2024, 3, 12), dt.datetime(2024, 3, 19))

LIST_DAY = dt.date(2024, 3, 19)
HOLDOUT_LIST_DAY = dt.date(2024, 3, 18)
AUDIT_AS_OF = dt.date(2024, 3, 20)
RETENTION_DAYS = 2
