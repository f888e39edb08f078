"""Column expressions. None of them reads data or triggers a shuffle."""
