"""Order analytics for an online shop, expressed as Spark DataFrame jobs.

The library reads the shop's four tables (users, products, orders, order
lines) plus the feeds its jobs consume, and provides sales reports, product
search, integrity audits, bulk maintenance jobs, physical layouts for fast
range reads, approximate sketches and Structured Streaming jobs.  Every job is
a function from DataFrames (or a table root path) to a lazy DataFrame, so
Catalyst plans it and the work runs on the executors.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
