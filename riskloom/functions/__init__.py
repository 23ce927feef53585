"""Row-level column expressions that are evaluated entirely in the JVM."""
