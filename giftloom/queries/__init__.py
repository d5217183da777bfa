"""Every job and analysis as a function of ``(spark, data_dir)`` that returns a DataFrame.

``data_dir`` holds the input tables as ``<name>.parquet`` and is never modified. Queries that write data
use a new workspace in the session's shared folder. To persist state across runs, call the jobs in
``giftloom.plans`` and ``giftloom.streaming`` with your own workspace.
"""
