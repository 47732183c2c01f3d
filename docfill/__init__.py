"""Backfill keyed document collections from relational tables with Spark.

The package reads a wallet ledger, payments and users (from Parquet or over
JDBC), derives invoiceable-cost and user-to-wallet documents, sets rows with
unreadable values aside, upserts the documents into a collection snapshot and
renders them as bulk index requests for a search service.
"""

__version__ = "0.1.0"
