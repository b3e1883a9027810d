"""Column expressions: typing, hashing, text folding, rounding and dates.

All helpers return built-in Spark expressions, so they stay inside whole-stage
code generation; none of them is a Python UDF.
"""
