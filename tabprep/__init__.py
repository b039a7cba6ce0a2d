"""tabprep: tabular preparation, profiling and clustering on Spark.

Operators take and return DataFrames, take column names as arguments and
never mutate their input.  Fits (quartiles, modes, min/max, cut points,
centroids) are aggregates whose few values come back to the driver; the
transforms that use them are lazy column expressions, so table rows never
pass through the driver.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
