"""Runnable jobs over a folder of input tables.

A folder holds ``trips.parquet``, ``late_trips.parquet`` and
``zone_lookup.parquet``.  Each job takes ``(spark, folder)`` and returns a
DataFrame; jobs that write tables write under the session's checkpoint
folder and return what they read back.
"""
