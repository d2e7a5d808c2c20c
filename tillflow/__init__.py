"""tillflow: Spark jobs for a retail event feed.

Sale and stock-movement events arrive as JSON messages on two topics. The
library decodes and validates them, stores them in month-partitioned Parquet
tables, and computes the dashboard figures (hourly sales, top stock movers,
latest sales, feed status) plus feed-quality and consumer-offset reports.
Every transformation is a ``DataFrame -> DataFrame`` function, so the same
code serves batch jobs and Structured Streaming queries.
"""

__version__ = "0.1.0"
