"""clickrank: rank keys in large click logs and follow them across periods.

A library of Spark DataFrame jobs over clickstream data: per-key totals,
exact and repeatable top-k selections, follow-ups of one period's top keys in
a later period, key-list matching, text dump ingestion and export, link-graph
analytics, sketches, and Structured Streaming jobs over a live click feed.
"""

__version__ = "0.1.0"
