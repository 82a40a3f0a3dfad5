"""Column-level transformations as Spark SQL expressions.

Each function takes column names or expressions and returns a SQL string for ``selectExpr``, ``where``
or ``expr``. This lets each entity be built in a single projection that runs entirely in generated JVM code.
"""
