"""tabflow: DataFrame operators for profiling a labelled table, learning
imputation statistics, deriving features, training a random forest and
scoring new records, all expressed as Spark SQL / MLlib plans.

Subpackages:

- ``sources``   fixed-schema table readers, CSV reader/writer, manifest parsing
- ``functions`` column expressions (missing tests, bins, token extraction)
- ``operators`` DataFrame operators (profiles, quantiles, imputation, features,
  encoding, model, metrics)
- ``plans``     the passenger and document jobs built from the operators
- ``streaming`` restartable Structured Streaming versions of the jobs
"""

__version__ = "0.1.0"
