"""Whole jobs over a folder of input tables, each a function of ``(spark, tables_dir)``.

Every plan reads Parquet tables from ``tables_dir`` and returns a lazy
DataFrame. Jobs that must save results write under a new folder of the shared
work area (see :mod:`quire.session`) unless given an output folder, and return
what they saved, read back from disk.

The ``*_SQL`` constants beside the plans state the same results in DuckDB SQL
over views named after the tables; the tests compare each plan with its SQL.
"""
