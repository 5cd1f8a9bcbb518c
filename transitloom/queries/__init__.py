"""Predefined queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds an unpacked archive, a stored timetable and the owner settings as Parquet
tables. It is treated as read-only: jobs write files and tables to a scratch folder, and results
are read back from there. For persistent output, call the job in ``plans`` or ``streaming``.
"""
