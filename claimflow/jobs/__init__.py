"""Ready-to-run jobs.  Each takes a SparkSession and the folder holding the
landed tables as Parquet (``claims.parquet``, ``members.parquet``, ...) and
returns the job's result as a DataFrame."""
