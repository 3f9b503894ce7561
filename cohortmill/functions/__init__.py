"""Column expressions for cleaning cell values. All of them run in the JVM."""
