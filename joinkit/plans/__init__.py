"""Jobs: each reads stored tables from a folder, runs operators and returns a DataFrame.

Every job takes ``(spark, tables_dir)``, where ``tables_dir`` holds one Parquet
dataset per table.  Jobs that write outputs put them in a fresh folder under
the session's checkpoint directory and return a DataFrame read back from them.
"""
