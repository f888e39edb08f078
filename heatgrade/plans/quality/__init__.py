"""Data quality checks for issues that make the reports incorrect or incomplete."""
