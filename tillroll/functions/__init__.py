"""Column expressions: splitting raw records, typing fields, money and report text.

Everything here builds JVM-side Spark expressions; nothing runs Python per row.
"""
