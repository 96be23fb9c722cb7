"""Models fitted on Spark: linear models from distributed moments, MLlib trees, and sequence networks."""
