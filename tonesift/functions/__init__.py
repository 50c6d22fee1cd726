"""Column expressions. All of them run in the JVM and work in batch and streaming plans."""
