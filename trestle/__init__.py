"""trestle: table cleaning, daily time-series and customer-loyalty jobs on Spark.

Every job is a function from DataFrames to a DataFrame built only from Spark's
built-in expressions, so Catalyst plans it and it runs unchanged on a cluster.
"""

__version__ = "0.1.0"
