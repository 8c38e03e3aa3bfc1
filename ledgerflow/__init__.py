"""ledgerflow: a brokerage data warehouse built from raw operational feeds on Apache Spark.

The package turns the raw feeds of a brokerage (customer action logs, change-data-capture
extracts, fixed-width financial news lines, prospect lists, trades, cash and market data)
into an audited dimensional warehouse with slowly changing dimensions, and keeps it up to
date batch by batch or from streams.

Layout:

* ``sources``   -- reading feeds (Parquet tables, delimited extracts, fixed-width lines,
                   nested action logs) and the table store the warehouse is written to.
* ``functions`` -- column expressions: code decoding, phone formatting, date keys,
                   marketing tags.
* ``operators`` -- generic DataFrame -> DataFrame building blocks: forward fill, type-2
                   versioning, as-of and interval joins, rolling extremes, merges.
* ``plans``     -- the warehouse jobs and the analytic and audit queries composed from them.
* ``streaming`` -- the same change logic run on Structured Streaming.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
