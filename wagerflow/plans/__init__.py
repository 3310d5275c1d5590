"""Whole jobs over a folder of tables.

Each job function takes the Spark session and the folder that holds the input
tables as ``<name>.parquet``, plus keyword parameters, and returns a DataFrame.
Jobs that write tables put them under the session's shared checkpoint folder
unless told otherwise.
"""

# Report time the jobs default to: the end of the January 2024 betting data
# they are usually pointed at. Live callers pass ``as_of`` explicitly.
REPORT_TIME = "2024-01-30 23:30:00"
