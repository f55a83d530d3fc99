"""End-to-end jobs.  Each takes ``(spark, folder)``, where ``folder`` holds one Parquet
file per extract (``<name>.parquet``), and returns the job's result as a DataFrame."""
