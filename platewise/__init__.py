"""platewise: population-scale nutrition, body and training analytics on Spark.

Every operator is a pure ``DataFrame -> DataFrame`` function that computes its
answer for all subjects and all periods in one Spark plan.  ``plans`` holds the
runnable jobs that read a folder of Parquet tables, ``streaming`` the
Structured Streaming forms, and ``sources`` the declared table schemas.
"""

__version__ = "0.1.0"
