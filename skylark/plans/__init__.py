"""Complete batch jobs.  Each takes a session and the folder holding the input tables.

Tables are read as ``<tables_dir>/<name>.parquet``.  Jobs that write (archives, reports, routed
outputs) write below the session's ``spark.checkpoint.dir`` and return the written result read back.
"""
