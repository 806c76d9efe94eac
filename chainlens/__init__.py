"""chainlens: Bitcoin ledger analytics as Spark DataFrame jobs.

The package turns raw block files and exported text into typed block and
transaction tables, and computes ledger statistics over them: monthly
activity, address growth, address reuse and holding times, chain structure
and wallet clusters.

Layout:
    functions/  column expressions (time and month formats, list packing, coin units)
    sources/    readers and writers: Parquet ledger tables, text exports, block files
    operators/  DataFrame -> DataFrame analytics
    plans/      end-to-end jobs and named queries over a ledger folder
    streaming/  Structured Streaming versions of the ingest and the statistics
"""

__version__ = "0.1.0"
