"""Column expressions for dates, missing values, names and error metrics."""
