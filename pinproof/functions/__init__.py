"""Column expressions, all evaluated in the JVM.

Arguments are column names or arbitrary Spark SQL expressions. Functions with the ``_sql`` suffix
return SQL strings that can be embedded in larger expressions; the others return a Column.
"""
