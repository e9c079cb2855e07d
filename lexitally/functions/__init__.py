"""Column expressions. All are built-in Spark functions and run inside the JVM."""
