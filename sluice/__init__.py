"""sluice: a Spark-native ingestion layer for a landing bucket of raw files.

The landing bucket is seen through two tables: an object inventory (one row
per stored object version) and the objects' content as lines.  Every job in
this package is a DataFrame plan over those tables (or over real files read
with Spark's file sources), so listing, validation, parsing, conversion to
Parquet and auditing all run as distributed Spark work.

Layout:
    sources/    reading inventories, content lines, notifications, real files
    functions/  column expressions (key parsing, CSV/SQL text, URL decoding)
    operators/  DataFrame operators (manifest selection, routing, CSV records,
                JSON/XML documents, SQL dumps, running totals)
    plans/      jobs: reports, checks, ingestion into bronze, ledger upkeep
    streaming/  Structured Streaming jobs over notifications and file streams
"""

__version__ = "0.1.0"
