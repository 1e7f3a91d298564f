"""Column expression helpers that take column names and are evaluated in the JVM."""
