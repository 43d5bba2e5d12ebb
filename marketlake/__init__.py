"""marketlake: market time-series analytics on Spark DataFrames.

The library turns raw per-observation documents (currency rates, commodity and
stock bars, policy rates) and wide daily tables into latest-value snapshots,
dashboard tables, trailing windows, gap-filled series, correlation matrices,
summary statistics and chart-ready datasets. Every operator is a function from
DataFrames to DataFrames; the dashboard series list, window lengths and row
counts are parameters with defaults, not hard-wired constants.

Sub-packages:

* ``functions``  column expressions (NaN handling, UTC days, display text)
* ``sources``    readers and writers for the document and wide tables
* ``operators``  reusable DataFrame operators (ranking, filling, statistics, ...)
* ``plans``      end-to-end jobs that read a folder of tables and return results
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
