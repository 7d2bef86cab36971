"""Named jobs.  Each public function takes (spark, data_dir, ...) and returns a DataFrame.

``data_dir`` holds the raw tables as ``<name>.parquet``.  Jobs that must
persist results write them below the output root (see ``txnrisk.session``).
Reference SQL constants (``*_SQL``) state the same result in plain SQL over
the raw tables, for cross-checking with another engine.
"""
