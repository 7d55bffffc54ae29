"""roadledger: a Spark-native pipeline for incident records that change over time.

Raw source pages are validated and normalised, appended to an observation log,
folded into a current-state table with ordered upserts, and turned into a star
schema with type-2 history, location cells and point-in-time enrichment. Every
step is a DataFrame transformation; data-quality checks are DataFrames whose
rows are violations.

Subpackages:
    functions   column expressions (text, numbers, timestamps, location cells, JSON)
    sources     readers for the stored tables, API pages and landed NDJSON files
    sinks       versioned tables and the partitioned observation store
    operators   DataFrame -> DataFrame building blocks (staging, merge, history, ...)
    plans       end-to-end jobs over a folder of tables
    streaming   Structured Streaming versions of the ingestion jobs
"""

__version__ = "0.1.0"
