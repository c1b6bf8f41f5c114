"""cartrank: shopping-behaviour analytics and explainable product recommendations on Spark.

Every operator is a function from DataFrames to DataFrames. Operators never write
and never create a session; at most they read one bounded value on the driver (a
row-count check before a broadcast, or the largest cart size that bounds a rank
cut). The jobs in ``cartrank.plans`` wire them to tables and write layers.
"""

__all__ = ["params"]
