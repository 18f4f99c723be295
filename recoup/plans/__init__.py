"""Jobs and reports, organised by subject area.

Modules contain DataFrame transformations. Each subject area's ``queries`` module binds them to a
data directory as functions of ``(spark, data_dir)``, and its ``sql`` directory contains equivalent
SQL queries that the tests use as a reference.
"""
