"""Spark analytics jobs for a book (portfolio) of overdue accounts.

Raw extracts are loaded into a Bronze layer, cleaned into Silver and aggregated into Gold. Reports,
quality checks, incremental merges, streams and models all build on the same cleaning rules.
"""

__version__ = "0.1.0"
