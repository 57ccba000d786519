"""Ready-to-run jobs.  Each takes a SparkSession and the folder holding the input
tables (``<name>.parquet``), plus keyword parameters, and returns a DataFrame.  Jobs
that write (tables, indexes, checkpoints) write under a new folder in the session's
checkpoint directory and return what they wrote, read back."""
