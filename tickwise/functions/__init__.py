"""Column expressions: JSON decoding, safe arithmetic and calendar fields.

Everything here returns a ``pyspark.sql.Column`` built from Spark built-ins, so
it stays inside whole-stage code generation.
"""
