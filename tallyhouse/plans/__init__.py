"""Reports and jobs, organized by domain.

A *query* is a function of ``(spark, folder)`` that returns a DataFrame. A *job* takes a
``Warehouse`` and writes its results there. Most jobs also have a query that performs a dry run
in a temporary warehouse and returns the result.
"""
