"""Table-agnostic column expressions that run natively in the JVM."""
