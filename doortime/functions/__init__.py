"""Scalar and aggregate expressions composed from Spark built-in functions.

Each helper takes and returns Spark SQL strings, for use in ``selectExpr`` or ``F.expr``. The order tables are
wide, and one string per column needs a single JVM call, whereas a tree of ``Column`` objects needs dozens.
"""
