"""kestrel: Spark jobs for movie ratings, link graphs, people records and word streams.

Every job is a function from DataFrames to DataFrames built from Spark's own
operators, plus a thin ``*_job(spark, data_dir)`` entry that reads a data set
folder of one Parquet table per name and runs it.
"""

__version__ = "0.1.0"
