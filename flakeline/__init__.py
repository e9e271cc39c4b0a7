"""flakeline: turn a wide, messy order-item export into a validated snowflake schema on Spark.

The package is a set of DataFrame-to-DataFrame operators plus the supply-chain model built with
them:

* ``sources``    reading the export, Bronze landing, warehouse tables and the audit log
* ``functions``  column expressions (header and text normalisation, timestamps, run-scoped keys)
* ``operators``  generic table operators (keep-first, dense numbering, lookups, key resolution,
                 quality checks, sampling, profiling, history, item-set mining)
* ``plans``      the supply-chain model: cleaning, dimensions, facts, full and incremental loads,
                 reports and learned models
* ``streaming``  continuous loading of landed batches and windowed stream reports
* ``jobs``       ready-made jobs of ``(spark, data_dir)`` over the export tables
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
