"""Column expressions shared by the operators. All are native and stay in the JVM."""
