"""Column expressions. All of them run in the JVM, under any session time zone or ANSI setting."""
