"""Column expressions shared by models and reports. All of them run inside the JVM."""
