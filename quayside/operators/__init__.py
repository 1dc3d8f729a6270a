"""Table-level operators: every result is a DataFrame, nothing is printed."""
