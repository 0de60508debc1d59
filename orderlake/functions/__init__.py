"""Column expressions. All of them run inside the JVM and are independent of the session time zone."""
