"""nestcast: time-series preparation, nested forecasting and forecast scoring on Spark.

Every operator is a function from DataFrames to a lazy DataFrame and takes ``keys``,
the series-identifier columns, so one call handles any number of series in parallel.
"""

__version__ = "0.1.0"
