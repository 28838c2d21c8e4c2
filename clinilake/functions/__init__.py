"""Column expressions that use only built-in Spark functions, so evaluation stays in the JVM."""
