"""Column expressions for parsing raw text. All run in the JVM, and none raises on malformed input."""
