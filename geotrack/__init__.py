"""geotrack: geospatial tagging and vehicle-movement analytics on Spark DataFrames.

Every operator is a plain function from DataFrames to a DataFrame whose work runs
inside Spark (built-in expressions, joins, windows and aggregations); geometry is an
ordinary struct column, so no Spark plug-in or native geometry library is needed.
"""

__version__ = "0.1.0"
