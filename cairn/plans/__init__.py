"""Jobs: each reads the store's tables under one folder and returns its result.

A job is a function of ``(spark, base)`` where ``base`` is the folder holding
one Parquet file per table. Jobs wire sources to operators; the operators
know only DataFrames.
"""
