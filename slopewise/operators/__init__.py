"""General-purpose, model-agnostic operators for tables of any size."""
