"""starload: incremental loading of a retail star schema on Spark.

Change batches from operational systems are staged as Parquet, conformed,
folded into dimensions with stable surrogate keys and merged into one sales
fact.  Every step is a DataFrame transformation; I/O stays at the edges.
"""

__all__ = ["specs", "session"]
