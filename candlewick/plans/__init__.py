"""Jobs: each function takes (spark, data_folder) and returns a DataFrame.

The folder holds the input tables as ``<name>.parquet``; jobs that write
tables put them in a fresh folder under the session's shared checkpoint
directory and return what they wrote.
"""
