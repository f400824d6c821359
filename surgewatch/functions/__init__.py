"""Column expressions for time arithmetic, sorted arrays and strict JSON parsing. All run natively in the JVM."""
