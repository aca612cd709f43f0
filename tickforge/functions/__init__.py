"""Column expressions shared by the operators (JVM-side, inside whole-stage code generation)."""
