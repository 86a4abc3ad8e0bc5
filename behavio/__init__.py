"""behavio: user-behaviour analytics on Spark.

Turns large impression and action logs into one feature row per user and
trains retention and order-propensity classifiers on those rows.  Every job is
a plain function from DataFrames (or a data folder) to a DataFrame, so Catalyst
plans the whole chain and the work is partitioned and shuffled by Spark.

Sub-packages:

- ``sources``: reading, validating and writing tables (raw log ingest, stores).
- ``functions``: column expressions (ratios, calendar parts, tag parsing).
- ``operators``: reusable relational building blocks (group statistics,
  encoders, ordered-neighbour sequences, popularity flags, sketches).
- ``plans``: the feature pipelines and model workflows built from them.
- ``streaming``: Structured Streaming versions of ingest and running totals.
"""

__version__ = "0.1.0"
