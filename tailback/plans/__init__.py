"""End-to-end jobs, from input tables to results.

A job takes a session and ``data_dir``, a directory of input tables (see ``Dataset``), and returns its result. A
job that maintains tables also takes an ``output`` directory for them, which defaults to a scratch directory.
Each ``*_sql`` module holds DuckDB reference queries for the matching job module. Tests compare the results of both.
"""
