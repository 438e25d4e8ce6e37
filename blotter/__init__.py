"""Incident-record analytics on Apache Spark.

Cleans public-safety incident records landed from an open-data portal into a
year-partitioned Parquet table and derives the reports a data team publishes
from it: trends, breakdowns, data-quality audits, current-record tables,
spatial and modus-operandi analyses, and streaming counterparts. Every step is
a DataFrame transformation that Spark plans and distributes.
"""

__version__ = "0.1.0"
