"""Predefined pipelines that run the jobs and reports on a dataset directory.

Every public function takes ``(spark, data_dir)``, performs real I/O in a scratch directory and
returns the output it reads back. Each module has a companion ``*_sql`` module that computes the
same results in DuckDB SQL; the tests compare the two.
"""
