"""Column expressions shared by every job; all run inside the JVM."""
