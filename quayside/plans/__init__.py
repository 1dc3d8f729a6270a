"""Whole jobs over a folder of landing tables or of raw CSV lines.

Functions named after a job take ``(spark, folder)`` and return the job's
result as a DataFrame; the DataFrame-level building blocks live in
``quayside.operators``.
"""
