"""shoptrail: Spark jobs for a storefront event stream.

The package validates JSON events from a message topic, keeps the serving
tables (one row per event id, running totals per traffic source), and builds
the reports, checks, exports and monitoring views that operators of such a
stream need. Everything is expressed with DataFrames so that the same
operators serve batch backfills and Structured Streaming jobs.
"""

__version__ = "0.1.0"
