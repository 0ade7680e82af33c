"""End-to-end batch jobs.  Each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds the input tables as ``<name>.parquet``.  Jobs that write
tables, quarantines or models put them under ``demandflow.config.output_root``.
"""
