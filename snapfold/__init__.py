"""snapfold: load daily CRM snapshots into a dimensional warehouse with Spark.

Landed API responses (pages and the objects on them) are flattened into typed
rows, checked against the warehouse column types, primary keys and foreign
keys, and merged load by load into Parquet tables as slowly changing
dimensions of type 1 (overwrite), type 2 (version history) or type 3
(previous value).  Every step is a DataFrame transformation, so the same code
runs on a laptop and on a cluster.
"""

__all__ = ["specs"]
