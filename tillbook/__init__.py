"""Historically accurate retail reporting on PySpark.

Loads landed files into raw tables, tracks master data as SCD Type 2 history, and joins each order line to
the customer, product, category and department versions that were valid when the order was placed.
"""

__version__ = "0.1.0"
