"""Named queries: functions that take a SparkSession and a directory of landed tables and return one DataFrame.

Each call computes its result from the landed data alone. Queries that publish tables or persist state write to a new
directory under ``spark.checkpoint.dir``; the jobs in ``seatledger.plans`` do the same against a persistent store.
"""
