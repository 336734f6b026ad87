"""Ready-to-run jobs that take a SparkSession and a directory of input tables and return a DataFrame.

A plan only selects inputs and settings, and delegates the work to library functions. Plans that
write data use a new scratch directory. If a plan can be expressed in portable SQL, it is followed by
a constant with the equivalent DuckDB query, and the tests compare the two results.
"""
