"""Column expressions used by the jobs. All are Spark built-ins composed, so they
stay inside whole-stage code generation; none is a Python UDF."""
