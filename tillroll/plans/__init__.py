"""Queries and batch jobs over a directory of raw tables, with one package per business domain.

Each is a function of ``(spark, data_dir)`` that returns a DataFrame. Those that write tables also
take an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Jobs are
idempotent and safe to rerun after a failure: each table is replaced atomically, and a load of the
same files is appended only once.

The ``sql`` directories contain the equivalent DuckDB queries; see :mod:`tillroll.crosscheck`.
"""
