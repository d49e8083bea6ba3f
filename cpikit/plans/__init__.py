"""Named jobs over a folder of stored tables.

Every public function here takes ``(spark, data_dir, ...)`` where
``data_dir`` holds ``<table>.parquet`` for the tables the job reads, and
returns a DataFrame.  Jobs that must also write results, fail on bad input or
log warnings do so before returning.
"""
