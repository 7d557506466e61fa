"""End-to-end jobs over the flights, airport_codes and baby_names tables.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds one Parquet
file per table, and returns a DataFrame. Jobs that persist a result write it
under the session's checkpoint folder (see ``tarmac.sources.storage``) and
return the table as read back. Where a job's result can be stated in SQL,
the module carries that SQL as a constant named for what it computes.
"""
