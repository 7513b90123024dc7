"""Run parameters shared by the jobs.

The jobs never read the clock: the run's day and load time are parameters. These are
the values the packaged jobs use when called with only a session and a data folder.
"""

import datetime as dt

RUN_DAY = dt.date(2026, 1, 2)
RUN_TS = dt.datetime(2026, 1, 2, 6, 0, 0)
RERUN_TS = dt.datetime(2026, 1, 3, 6, 0, 0)
PREVIEW_ROWS = 100
TOP_ITEMS = 10
