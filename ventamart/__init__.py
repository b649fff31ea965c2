"""ventamart: sales reporting, data-mart loading and synthetic pharmacy data on Spark.

The package is a set of functions from DataFrames to DataFrames, with I/O at the
edges:

* ``sources``    read the raw invoicing extract with declared schemas and stage it.
* ``functions``  column expressions: canonical codes, amounts, date labels, bands,
                 seeded hash draws.
* ``operators``  reusable relational building blocks: surrogate keys, insert-only
                 merge, mart rules, orphan checks, ranking, sampling, sketches,
                 frequent itemsets.
* ``plans``      the jobs: reports, analytics, dimension loads, data quality, the
                 pharmacy generator and models.
* ``streaming``  Structured Streaming versions of the incremental loads.
"""

__version__ = "0.1.0"
