"""Jobs and queries: operators composed into the work a data team runs.

Functions named ``*_query`` take ``(spark, tables_dir)``, read the tables of
that folder and return a DataFrame; the rest take and return DataFrames.
"""
