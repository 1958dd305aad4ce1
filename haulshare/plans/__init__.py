"""Predefined queries. Each takes a session and a data directory, and returns a DataFrame with amounts as doubles.

Queries use the default tariff, the default filters and report year 2025. Any tables are written to a new directory
under ``spark.checkpoint.dir``; call the functions in ``haulshare.jobs`` to set the output path and parameters.
"""
