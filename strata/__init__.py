"""strata: bronze, silver and gold layers for ride-hailing and meal-ordering data on Spark.

Operators take and return DataFrames or Columns, so they compose with
``DataFrame.transform``.  Only :mod:`strata.sources` and :mod:`strata.streaming`
touch storage.  Pipelines in :mod:`strata.plans` wire the operators into the
ride and food jobs.
"""

__version__ = "0.1.0"
