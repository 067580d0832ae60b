"""portflow: port traffic and trade tonnage analytics on Apache Spark.

The package turns delivered CSV feeds of border crossings and principal-port
tonnage into typed Parquet snapshots and catalog tables, builds the monthly
reporting tables, and answers questions about how traffic changes and which
ports depend on imports. Every job is a DataFrame plan that Spark distributes.

Layout:

* ``functions``  column expressions (month parsing, shares, bands, text folding)
* ``sources``    feed parsing, ingest, fetch, Parquet snapshots and catalog tables
* ``operators``  reusable relational building blocks (latest-per-key, series,
                 geo search, connected components, sketches)
* ``plans``      the named jobs, each a function of ``(spark, root)``
* ``streaming``  Structured Streaming jobs over delivery folders
"""

__version__ = "0.1.0"
