"""ratestream: exchange-rate time series on Spark.

Snapshots of currency rates arrive as topic records, raw feed responses or
dropped text files. The library turns them into ticks (currency, rate text,
instant), files the ticks in a lake partitioned by local hour, and rolls the
lake up into hourly average, minimum and maximum rates per currency, with a
progress ledger that makes catch-up runs safe to repeat.

Everything is expressed with DataFrame, Spark SQL and Structured Streaming
built-ins, so Catalyst plans the work and it runs on any cluster size.
"""

__version__ = "0.1.0"

DEFAULT_TZ = "Asia/Jerusalem"
