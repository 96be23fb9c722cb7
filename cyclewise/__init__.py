"""cyclewise: remaining-useful-life analytics for engine fleets on Apache Spark.

The library reads run-to-failure telemetry (landed readings, raw text uploads,
zipped exports, life-value series), curates it, labels every reading with the
cycles left before failure, prunes and scales features, builds sliding windows,
makes repeatable splits, fits linear, tree and sequence models, and reports
model comparisons and error analyses as DataFrames.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions; Python runs on executors only where Spark has no operator for the
job (zip archives and neural sequence training).
"""

__all__ = ["columns"]
