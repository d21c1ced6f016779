"""Directory ETL on Spark.

Builds and maintains a business directory from stored web pages: field
extraction from raw HTML, column clean-up, duplicate detection and merging,
slug and id allocation, matching between the document store ("pros") and the
published company table, and keyed patching in batch or through Structured
Streaming. Every step is a DataFrame-in, DataFrame-out function.
"""

__version__ = "0.1.0"
