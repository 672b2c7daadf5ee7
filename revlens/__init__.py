"""revlens: product, revenue and retail analytics as Spark DataFrame jobs.

The package turns clickstream events, subscription payments, ad reports and
retail sales lines into funnels, conversion rates, cohorts, lifetime value,
recurring-revenue movements, campaign metrics, rankings and data profiles.
Every analysis is a function from DataFrames to a lazy DataFrame built from
Spark's own expressions, so Catalyst plans it and executors run it
distributed.

Sub-packages:

* ``sources``   declared schemas, Parquet and delimited-text readers and the
  resumable clickstream ingest job.
* ``functions`` column expressions that differ from Spark defaults (Sunday
  weeks, first-match parameter lookup, percent decoding, ...).
* ``operators`` reusable distributed building blocks (global order without a
  single partition, exact medians, whole-table totals as scalar subqueries,
  chunked row repetition, clustered, concurrent and stored writes).
* ``plans``     the analyses themselves, one module per domain, each with a
  ``run_<name>(spark, base_dir)`` job that reads the tables it needs.
* ``streaming`` the incremental daily clickstream counts.
"""

__version__ = "0.1.0"
