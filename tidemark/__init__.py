"""tidemark: change-data-capture and lakehouse loading jobs on Spark DataFrames.

The library turns operational extracts and their change log into keyed operational
tables, current-state and history tables, and a small star model.  Every job is a
composition of Spark's own DataFrame operators; nothing is collected to the driver.

Subpackages:

* ``sources``   -- reading and writing extracts, CSV files, change logs and tables.
* ``functions`` -- column expressions shared by the jobs (keys, time, JSON decoding).
* ``operators`` -- DataFrame -> DataFrame building blocks (dedup, integrity, CDC, layout).
* ``plans``     -- end-to-end jobs over a folder of extracts, ``job(spark, folder)``.
* ``streaming`` -- Structured Streaming versions of the change-log jobs.
"""

__version__ = "0.1.0"
