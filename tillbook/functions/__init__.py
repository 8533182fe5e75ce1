"""Scalar and aggregate expressions, as Spark SQL strings for ``selectExpr``, ``where`` and ``F.expr``.

All expressions are independent of the session time zone and ANSI mode.
"""
