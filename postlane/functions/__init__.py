"""Column expressions that use Spark built-in functions and support both batch and streaming DataFrames."""
