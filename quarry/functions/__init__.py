"""Column expressions shared by the operators. All are built from Spark's own functions,
so they run inside whole-stage code generation with no Python in the row path."""
