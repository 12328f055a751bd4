"""Finance jobs, organized as one package per subject area.

Each package's modules define DataFrame transformations. `books` connects them to the input
tables, `close` publishes their results, and each package's `queries` module exposes its results as
functions that take a SparkSession and a folder of input tables.
"""
