"""Jobs over tables on disk: each reads the tables it needs from a data folder
(``<data_dir>/<table>.parquet``), runs the operators and returns a DataFrame.

Jobs that write (ingest, exports, maintenance) put their output in a fresh
folder below the session's ``spark.checkpoint.dir`` and return what they
read back from it, so the returned rows are exactly what was written.
"""

# Reporting cut-off used when no ``as_of`` is given: the end of the current
# event-log span.
REPORT_AS_OF = "2026-03-31 23:30:00"
