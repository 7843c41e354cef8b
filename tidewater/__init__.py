"""tidewater: batch and streaming analytics expressed as Spark DataFrame plans.

Sub-packages:

* ``sources``   – table loaders with declared schemas, file/JDBC readers, the snapshot store.
* ``functions`` – Column-level helpers (log parsing, dates, text, JSON fields, criteria).
* ``operators`` – DataFrame-to-DataFrame operators (joins, aggregates, ordered analytics,
  iteration, graphs, routing, sampling).
* ``ml``        – MLlib pipelines (regression, classification, trees, clustering, ALS).
* ``streaming`` – Structured Streaming jobs and the stateful functions they use.
* ``plans``     – ready-made analyses over the business tables, each a function of
  ``(spark, table_dir)`` that returns a DataFrame.
"""

__version__ = "0.1.0"
