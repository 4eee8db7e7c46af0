"""Batch jobs: the warehouse build, its audits and downstream reports.

A job is a function of ``(spark, folder)`` that returns a DataFrame. Jobs that write tables also
take ``output``, which defaults to a new folder in the shared scratch space. Each ``*_sql`` module
defines the expected results of its companion module in plain DuckDB SQL.
"""
