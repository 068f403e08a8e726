"""Column expressions. All use Spark's built-in functions, so they run in generated JVM code."""
