"""Clean customer tables and mine their purchase data with Apache Spark."""

__version__ = "0.1.0"
