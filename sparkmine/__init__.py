"""sparkmine: batch data mining on Spark DataFrames.

Word statistics, friend suggestions from mutual connections, market-basket
rules, similarity and collaborative filtering, k-means clustering, and exact and
hash-based nearest-neighbour search. Every operator is a function from
DataFrames to DataFrames built from Spark's own expressions, so Catalyst plans
it and the work is partitioned and shuffled by Spark.

Layout:

- ``sources``: table schemas, line parsers with quarantine, text readers, sinks.
- ``functions``: column expressions shared by the operators (tokens, vector
  distances, seeded hashing, ranking helpers).
- ``operators``: the mining operators, one module per family.
- ``plans``: whole jobs over the stored tables, taking a table folder.
- ``streaming``: streaming and incremental maintenance of counts.
"""

__version__ = "0.1.0"
