"""Named analyses over the supported datasets.

Each module loads one dataset, cleans it and answers that dataset's questions.
Functions named ``*_job`` take ``(spark, tables_dir)`` where ``tables_dir``
holds the input tables as ``<name>.parquet`` and return the answer as a
DataFrame; the other functions take and return DataFrames.
"""
