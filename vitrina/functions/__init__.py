"""Column functions: each takes and returns a pyspark ``Column`` and runs inside the JVM."""
