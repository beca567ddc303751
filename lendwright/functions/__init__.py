"""Column expressions for text, dates, money and CSV records. All of them run in the JVM."""
