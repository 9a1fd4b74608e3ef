"""Retail sales analytics on Spark.

Ranks stores, items and days by net profit or units sold over ranges of day
keys, reports store profit beside employee counts, and ingests raw
pipe-delimited sales and store files into typed tables.  Every job is a
DataFrame plan: scans, filters, aggregates, joins and top-k are left to
Catalyst and the adaptive executor.
"""

__version__ = "0.1.0"
