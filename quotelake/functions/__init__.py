"""Column expressions for time ranges, threshold labels, exact arithmetic and text."""
