"""Reading input tables and writing tables and reports."""
