"""Column-expression helpers: seeded hashes, array statistics and error metrics."""
