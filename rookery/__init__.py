"""rookery: a PySpark engine for landing REST API payloads into a layered warehouse.

Raw HTTP responses (one row per landed response) are parsed, gated per load
batch, exploded into typed leaderboard and player-statistics rows, checked
against declared table contracts, and written to bronze, silver and gold
tables.  Every step is a DataFrame-to-DataFrame function so the same code runs
on a laptop and on a large cluster.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python code of this package that runs on executors (pandas UDFs, grouped
# state functions) is shipped by value, so executors need no copy installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
