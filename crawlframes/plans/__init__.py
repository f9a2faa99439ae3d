"""Ready-made Spark jobs.  Each job takes ``(spark, root)`` where ``root`` is the
folder holding the Parquet record tables, and returns a DataFrame; the
DataFrame-level functions beside them take record DataFrames directly."""
