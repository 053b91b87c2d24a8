"""Named jobs: each reads the input tables from a data folder and returns a DataFrame.

Jobs whose result is also a written dataset write it under the session's work folder
(``spark.checkpoint.dir``) and return the rows read back from what was written.
"""
