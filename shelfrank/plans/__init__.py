"""Batch jobs and reports.

Each is a function that takes a session and a source and returns a DataFrame. Jobs also take a target, write their
tables to it and return the written data. Where a result can be expressed in SQL, a SQL file of the same name is
stored alongside the code.
"""
