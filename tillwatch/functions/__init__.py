"""Helpers for building Spark SQL expressions.

Expressions are written as SQL strings so that built-in checks use the same syntax as user-defined
checks in a policy file. Unless its signature says otherwise, each function takes SQL expressions
and returns one for use in ``selectExpr``, ``where`` or an f-string.
"""
