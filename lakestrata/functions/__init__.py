"""Column-expression helpers. All of them are built-in Spark expressions, so they stay in
whole-stage code generation and never call back into Python."""
