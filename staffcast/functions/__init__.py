"""Column expressions for numbers, months and text. They all run inside the JVM."""
