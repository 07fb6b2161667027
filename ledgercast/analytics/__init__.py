"""Reports on actuals, plans and forecasts. Each report takes DataFrames and returns a DataFrame."""
