"""Builders for scalar and aggregate Spark SQL expression strings.

Each function takes column names or SQL expressions and returns an expression for ``selectExpr``,
``where`` or ``named_columns``. They use built-in functions only, and their results are independent
of the session time zone and ANSI mode.
"""
