"""Column expressions: every one is a built-in Spark expression, so it runs in
the JVM inside whole-stage code generation."""
