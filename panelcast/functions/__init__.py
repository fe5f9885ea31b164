"""Row-level SQL expression builders.

Every function takes column names or Spark SQL expressions and returns a SQL expression string, or a mapping from
column name to expression string. Feature tables are a hundred columns wide, and passing the JVM one string per column
makes planning several times faster than building each expression node by node from Python.
"""
