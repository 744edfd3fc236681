"""Sales and customer analytics for a music store, written as Spark DataFrame jobs.

Every analysis is a function from DataFrames to a lazy DataFrame built from
built-in Spark operators, with exact decimal arithmetic and deterministic
tie-breaks.  ``tillroll.jobs`` wraps each analysis as a job that reads the
store tables from a folder of Parquet files.
"""

__version__ = "0.1.0"
