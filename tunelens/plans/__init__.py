"""Batch jobs, with one package per subject area.

In each package, the modules define DataFrame transformations, ``queries.py`` binds them to a
directory of tables, and the ``.sql`` files define the expected results in plain SQL.
"""
