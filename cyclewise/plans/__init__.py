"""Jobs over a folder of landed tables.

Each job is a function ``(spark, folder) -> DataFrame`` that reads the tables
it needs from ``folder`` (``<folder>/<table>.parquet``), composes operators
from :mod:`cyclewise.operators`, writes the tables its step list names under
a fresh folder of the shared work root, and returns its result.
"""
