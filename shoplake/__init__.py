"""shoplake: an e-commerce lakehouse on stock Apache Spark.

Landing rows (one row per CSV line, with load columns) become raw (bronze)
tables, typed and validated silver tables and five gold reports. Later
batches are applied through change rows and upserts. Every job is a chain of
DataFrame operations; storage is plain Parquet with snapshot folders.

Modules:

* ``sources``   -- landing tables, CSV scans, the lake's table storage.
* ``functions`` -- column expressions: parsing, measures, clock arithmetic.
* ``operators`` -- reusable relational building blocks (resolution, quality
  checks, merges, change capture, sketches, graph components).
* ``plans``     -- the jobs and reports themselves.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
