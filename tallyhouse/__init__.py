"""Reports, table maintenance and record validation for relational data, built on PySpark."""

__version__ = "0.1.0"
