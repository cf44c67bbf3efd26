"""sluice: warehouse tables to product-analytics events and profiles, on Spark.

The package is a set of plain ``DataFrame -> DataFrame`` functions:

* ``sluice.sources``   -- scans of partitions, snapshots, stored SQL, JDBC, dictionaries, versioned cells
* ``sluice.functions`` -- column expressions: cleaning, path hierarchy, user keys, text dates, validation, encoding
* ``sluice.operators`` -- dimension filters, tenant resolution, enrichment joins, record shaping, delivery, health
* ``sluice.plans``     -- end-to-end feeds and the analytic reports built on the same tables
* ``sluice.streaming`` -- the same feeds driven by Structured Streaming
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
