"""Whole queries over a tables folder, and end-to-end programs.

Every query function takes ``(spark, folder)``, where ``folder`` holds one
``<name>.parquet`` line table per raw source, and returns a DataFrame.
"""
