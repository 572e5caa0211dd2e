"""Market scans and analytical reports on the candle history.

Each report takes a SparkSession, the landing directory and a `Scope`, and returns a DataFrame.
"""

from chandlery.functions.times import DAY

WEEK = 7 * DAY
MONTH = 30 * DAY
