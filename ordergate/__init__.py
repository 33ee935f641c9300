"""Data-quality checks and change history for nested order documents, on Spark.

The package is a set of DataFrame-to-DataFrame operators:

* ``functions``  -- column expressions (order-time dates, JSON field reads, value kinds)
* ``sources``    -- reading, creating, appending to and replacing tables
* ``operators``  -- the contract checks, schema drift, line-item shredding, type-2
  history, transitions, the daily volume series and its circuit breaker, audits
* ``plans``      -- whole jobs over a folder of tables (``plans.jobs``) and the gated
  ingest that chains the operators
* ``streaming``  -- the same work kept current from a stream
"""
