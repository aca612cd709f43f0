"""tickforge: daily equity-price analytics on Apache Spark.

The package loads daily OHLCV bars from YAML deliveries and a sector listing, validates and
deduplicates them, derives calendar features and per-ticker indicators, keeps a store of
``stocks``, ``daily_prices`` and ``performance_metrics`` up to date through upserts, and answers
market questions (rankings, sector performance, monthly movers, correlation) over the stored
panel.  Every operator is a ``DataFrame -> DataFrame`` function, so plans stay lazy and Catalyst
sees the whole query.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers (the YAML parser, the correlation kernel) are shipped by
# value, so executors need not have this package installed or on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
