"""Retail demand forecasting and replenishment as Spark DataFrame jobs.

The package turns raw daily store sales, store attributes, daily product
sales with stock, JSON forecast requests and stock snapshots into clean
tables, features, data profiles, a boosted-tree demand model, scored
forecasts and replenishment decisions.

Layout:

* ``sources``    declared schemas, table readers and writers.
* ``functions``  column expressions (date parsing, rounding, normal quantile,
                 JSON request checks).
* ``operators``  DataFrame -> DataFrame building blocks.
* ``plans``      end-to-end batch jobs, one function per job.
* ``streaming``  Structured Streaming jobs and their idempotent sinks.
"""

__version__ = "0.1.0"
